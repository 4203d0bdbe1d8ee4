"""Reading and writing the stored tables: Parquet tables, ledger CSV snapshots, raw CSV lines."""
