"""Versioned reports that can be replaced atomically without affecting concurrent readers.

Each version is a separate Parquet directory, ``<report>/<number>-<random>``. The current version is
the last in name order with a ``_SUCCESS`` marker. This module never modifies or deletes a version.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from jobmarket.sources import storage

SUCCESS_MARKER = "_SUCCESS"


def publish_version(df: DataFrame, report_dir: str, source: str | None = None) -> None:
    """Write the next version, unless the current one was built from the same ``source``."""
    spark = df.sparkSession
    current_version = _find_current_version(spark, report_dir)
    if (
        source
        and current_version
        and storage.exists(spark, f"{report_dir}/{current_version}/_from-{source}")
    ):
        return
    version_number = (
        int(current_version.partition("-")[0]) + 1 if current_version else 1
    )
    version_dir = f"{report_dir}/{version_number:09}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version_dir)
    # Some clusters are configured not to write the success marker.
    storage.write_bytes(spark, f"{version_dir}/{SUCCESS_MARKER}", b"")
    if source:
        storage.write_bytes(spark, f"{version_dir}/_from-{source}", b"")


def read_current_version(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the latest committed version of a report."""
    if not (current_version := _find_current_version(spark, report_dir)):
        raise FileNotFoundError(f"Nothing has been published at {report_dir}")
    return spark.read.parquet(f"{report_dir}/{current_version}")


def _find_current_version(spark: SparkSession, report_dir: str) -> str | None:
    versions_desc = reversed(storage.list_matching(spark, report_dir, "[0-9]*-*"))
    committed_versions = (
        v
        for v in versions_desc
        if storage.exists(spark, f"{report_dir}/{v}/{SUCCESS_MARKER}")
    )
    return next(committed_versions, None)
