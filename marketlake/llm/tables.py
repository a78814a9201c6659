"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import new_run_folder


def written(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, computed once and read back from the shared folder.

    This cuts the lineage in a way that outlives executors, and lets the planner know the
    table's size, so that it broadcasts small tables only.
    """
    path = new_run_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
