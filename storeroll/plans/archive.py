"""What could move to an archive: filesets that catalog runs have not seen for long."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.operators.merge import run_stamp
from storeroll.operators.running import with_running_sums
from storeroll.plans.catalog import read_catalog_export


def archive_plan(spark: SparkSession, source_dir: str, parts: int = 10) -> DataFrame:
    """The filesets that each group archives, longest unseen first, until one of so many ``parts`` of its bytes is free.

    The last fileset of a group is the one that reaches the amount.
    """
    rows = read_catalog_export(spark, source_dir).where("deleted_at IS NULL AND total_bytes > 0")
    rows = rows.select("group_id", "fileset_id", "last_seen_at", "total_bytes")
    summed = with_running_sums(rows, "group_id", ["last_seen_at", "fileset_id"], "total_bytes")
    open_before = (F.col("running") - F.col("total_bytes")) * parts < F.col("whole")
    return summed.where(open_before).select(
        "group_id", "position", "fileset_id", "last_seen_at", "total_bytes", F.col("running").alias("freed_bytes")
    )


def owner_retention(
    spark: SparkSession, source_dir: str, as_of: datetime = datetime(2027, 1, 1), days: int = 180
) -> DataFrame:
    """Per owner, the active filesets that no catalog run has seen for so many days, and their bytes."""
    unseen = F.col("last_seen_at") <= run_stamp(as_of) - F.make_dt_interval(F.lit(days))
    return (
        read_catalog_export(spark, source_dir)
        .where(F.col("deleted_at").isNull() & unseen)
        .groupBy("owner_id")
        .agg(F.count(F.lit(1)).alias("filesets"), F.sum("total_bytes").cast("decimal(38,0)").alias("total_bytes"))
    )
