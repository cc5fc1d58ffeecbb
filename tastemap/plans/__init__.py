"""Ready-to-run jobs: each reads a data folder and returns a DataFrame.

Each job function takes ``(spark, data_dir)`` where ``data_dir`` holds the
Parquet tables (``recipes.parquet``, ``users.parquet``, ...).  Reference SQL
for a job, where its result can be stated in SQL, sits beside it as a ``.sql``
file of the same name; ``reference_sql(name)`` returns its text.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, "sql", f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    folder = os.path.join(_HERE, "sql")
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
