"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from starload.session import shared_folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost. The folder lies under ``spark.checkpoint.dir``.
    """
    folder = f"{shared_folder(df.sparkSession)}/tables/{uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
