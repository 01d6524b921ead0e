"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes (broadcasting small sides, splitting skewed partitions), UTC
# keeps timestamp-without-zone arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


@contextmanager
def early_filter(spark: SparkSession, keys: int) -> Iterator[None]:
    """Within it, Spark drops rows that find no partner in a join with ``keys`` selected keys before it moves them.

    It does so by a Bloom filter, which it uses only for very large scans by default.
    The filter is sized for the number of keys, up to Spark's limit for its bits.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    most = int(spark.conf.get(f"{prefix}maxNumBits"))
    wanted = {
        "applicationSideScanSizeThreshold": "0",
        "creationSideThreshold": str(1 << 50),
        "expectedNumItems": str(max(keys, 1)),
        "maxNumItems": str(max(keys, 1)),
        "numBits": str(min(max(8 * keys, 64), most)),
    }
    before = {name: spark.conf.get(prefix + name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(prefix + name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(prefix + name, value)


#: Raise this when a new version of the library loads other results or writes other files, so that old ones are not read.
FORMAT = 4


def work_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    """Folder for outputs derived from ``source_dir``, for one format of the library's tables."""
    location = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(f"{location}|{FORMAT}".encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/starload/{digest}/{name}"
