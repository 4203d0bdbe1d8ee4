"""Jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)`` plus optional parameters, reads the
tables it needs from ``tables_dir``, runs the operators and returns the
result DataFrame. Jobs that change the ledger or budgets also write a new
snapshot and a quarantine table under the session's shared folder.
"""

from importlib import resources as _resources


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what each job returns, keyed by job name.

    The SQL files sit in ``plans/sql``; tests run them over the same tables
    (registered as views under the table names) and compare the results.
    """
    folder = _resources.files(__name__).joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
