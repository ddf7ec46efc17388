"""Job: load the source tables under declared types and store one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeroll.sources import fs
from storeroll.sources.snapshot import snapshot_row_counts, write_snapshot
from storeroll.sources.tables import load_sources


def take_snapshot(spark: SparkSession, source_dir: str, target: str | None = None) -> str:
    """Validate and copy the eleven tables of ``source_dir`` into one snapshot folder."""
    src = load_sources(spark, source_dir)
    for name in src:
        src[name]  # reading the schema validates every table before any write
    return write_snapshot(src, target or fs.new_work_dir(spark, "snapshot"))


def source_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each table of a fresh, validated snapshot of the sources."""
    return snapshot_row_counts(spark, take_snapshot(spark, source_dir))
