"""Spend analytics and table preparation on Spark DataFrames.

The package has two halves:

* a spend ledger: validating submitted records, appending and deleting in
  bulk, budgets, monthly reports, top expenses and trend analytics;
* a table cleaner: profiling quality, filling or dropping gaps, removing
  repeated rows, encoding text columns, scaling numbers and exporting the
  result with an audit table of the run.

Operators in :mod:`tallyframe.operators` take and return DataFrames and are
built from Spark's own expressions. Jobs in :mod:`tallyframe.plans` read the
stored tables from a folder, run the operators and write their side outputs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
