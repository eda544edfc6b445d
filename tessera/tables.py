"""Tables that jobs leave for later jobs.

A table is a folder of versions.  Every write adds a version and readers take the newest
finished one, so a stopped write is never seen and a rerun replaces the table in one step.
Older versions stay for readers that still use them, until the table's owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _files(spark: SparkSession, path: str):
    """The path and its file system, whichever store it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def write_version(rows: DataFrame, folder: str, *partition: str) -> str:
    """Write ``rows`` as the newest version of the table at ``folder``; returns the version's own folder."""
    version = f"{folder}/{time.time_ns():020}-{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy(*partition).parquet(version)
    return version


def remove_version(spark: SparkSession, version: str) -> None:
    """Remove a folder that :func:`write_version` returned in this run."""
    path, files = _files(spark, version)
    files.delete(path, True)


def read_newest(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The newest finished version of the table at ``folder``; no rows if there is none."""
    marks, files = _files(spark, f"{folder}/*/_SUCCESS")
    versions = sorted(mark.getPath().getParent().toString() for mark in files.globStatus(marks) or [])
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[-1]).select(schema.names)


def stored(rows: DataFrame, folder: str, *partition: str) -> DataFrame:
    """Write ``rows`` as the newest version of the table at ``folder`` and read them from there."""
    version = write_version(rows, folder, *partition)
    return rows.sparkSession.read.schema(rows.schema).parquet(version).select(rows.columns)
