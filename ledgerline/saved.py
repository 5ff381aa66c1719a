"""Intermediate tables in the cluster's shared folder, where a lost executor can't take them along."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerline.session import shared_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to a new folder below spark.checkpoint.dir and read them from there."""
    path = f"{shared_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
