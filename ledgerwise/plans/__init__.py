"""End-to-end jobs.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the bank's tables
from ``data_dir`` and returns its result.  Where a job's result can be stated in plain
SQL, a ``<job>.sql`` file beside the job's module holds that statement; it reads the
same tables as views named after them and serves as an independent check.
"""

from __future__ import annotations

import os


def load_sql(module_file: str, name: str) -> str:
    """Text of ``<name>.sql`` stored next to ``module_file``."""
    path = os.path.join(os.path.dirname(os.path.abspath(module_file)), f"{name}.sql")
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def sql_names(module_file: str) -> list[str]:
    """Names of every SQL statement stored next to ``module_file``."""
    folder = os.path.dirname(os.path.abspath(module_file))
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
