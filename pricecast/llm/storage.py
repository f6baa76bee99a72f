"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pricecast.session import shared_dir


def new_folder(spark, label: str) -> str:
    """An unused path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, computed once and read from a Parquet table.

    This cuts the lineage, so a lost executor costs no recomputation, and it
    gives the planner the table's real size to choose joins by.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
