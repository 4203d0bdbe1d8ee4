"""Structured Streaming jobs: entries, deletes and budget edits applied as they arrive.

Every job reads its input with Spark's file stream source, keeps state in
Spark's state store or in small versioned tables, and writes each
micro-batch under its batch id, so a batch replayed after a stop rewrites
the same output instead of adding to it. A job restarted with the same
work folder resumes from its checkpoint.
"""
