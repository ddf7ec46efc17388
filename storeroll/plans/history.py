"""Reports over all published catalog versions: what runs did, how filesets changed, what owners used.

``catalog_version`` holds every version one below the other; ``run_at`` names
the version. Filesets have one row per version, so windows over a fileset
stay small, and what needs the order of the runs themselves only handles one
row per run. Every task gets that short list of runs, as dealing the versions
out by run would give each run's rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroll.schemas import CATALOG_VERSION
from storeroll.sources.fs import stored
from storeroll.sources.tables import conform, read_table

VALUES = ("owner_id", "group_id", "source_file_count", "total_bytes", "deleted")


def load_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{source_dir.rstrip('/')}/catalog_version.parquet"
    return conform(spark.read.parquet(path), CATALOG_VERSION, "catalog_version")


def runs(versions: DataFrame) -> DataFrame:
    """(run_at, number, previous_run, next_run) of each published version."""
    order = Window.orderBy("run_at")
    return versions.select("run_at").distinct().select(
        "run_at",
        F.row_number().over(order).alias("number"),
        F.lag("run_at").over(order).alias("previous_run"),
        F.lead("run_at").over(order).alias("next_run"),
    )


def catalog_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many filesets each run inserted, updated, revived and retained."""
    versions = load_versions(spark, source_dir)
    by_fileset = Window.partitionBy("fileset_id").orderBy("run_at")
    known = versions.select(
        "run_at",
        "first_seen_at",
        "last_seen_at",
        F.lag("run_at").over(by_fileset).alias("earlier_run"),
        F.lag("deleted_at").over(by_fileset).isNotNull().alias("was_deleted"),
    ).join(F.broadcast(runs(versions)), "run_at")
    revived = F.col("was_deleted") & (F.col("earlier_run") == F.col("previous_run"))
    outcome = (
        F.when(F.col("first_seen_at") == F.col("run_at"), "inserted")
        .when(F.col("last_seen_at") != F.col("run_at"), "retained")
        .when(revived, "revived")
        .otherwise("updated")
    )
    names = ("inserted", "updated", "revived", "retained")
    return known.groupBy("run_at").agg(*(F.count_if(outcome == name).alias(name) for name in names))


def catalog_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when until when each fileset had which owner, group, size and deletion state."""
    versions = load_versions(spark, source_dir).withColumn("deleted", F.col("deleted_at").isNotNull())
    known = versions.select("run_at", "fileset_id", *VALUES).join(F.broadcast(runs(versions)), "run_at")
    order = Window.partitionBy("fileset_id").orderBy("number")
    same = F.lag("number").over(order) == F.col("number") - 1
    for name in VALUES:
        same &= F.lag(name).over(order).eqNullSafe(F.col(name))
    changed = known.withColumn("changed", F.when(same, 0).otherwise(1))
    spans = changed.withColumn("span", F.sum("changed").over(order))
    return (
        spans.groupBy("fileset_id", "span", *VALUES)
        .agg(F.min("run_at").alias("valid_from"), F.max_by("next_run", "number").alias("valid_to"))
        .select("fileset_id", "valid_from", "valid_to", *VALUES)
    )


def storage_chargeback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-days that each owner's active filesets took up in each calendar month.

    A version counts from its run to the next one, so the newest version
    charges nothing yet.
    """
    versions = load_versions(spark, source_dir)
    held = (
        versions.where(F.col("deleted_at").isNull())
        .groupBy("run_at", "owner_id")
        .agg(F.sum("total_bytes").alias("bytes"))
        .join(runs(versions).where(F.col("next_run").isNotNull()), "run_at")
    )
    month = F.expr("INTERVAL 1 MONTH")
    first = lambda time: F.trunc(F.to_date(time), "month")
    months = held.withColumn("month", F.explode(F.sequence(first("run_at"), first("next_run"), month)))
    start = F.greatest("run_at", F.col("month").cast("timestamp_ntz"))
    end = F.least("next_run", F.add_months("month", 1).cast("timestamp_ntz"))
    seconds = (end - start).cast("interval second").cast("decimal(18,6)").cast("double")
    return (
        months.withColumn("seconds", seconds)
        .where(F.col("seconds") > 0)
        .groupBy("month", "owner_id")
        .agg(F.sum(F.col("bytes").cast("double") * F.col("seconds") / 86400).alias("byte_days"))
    )


def storage_at_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the owner of each import already stored at that moment, by the catalog version then in force.

    Versions are added up by owner first, so an import meets one row. The list
    of runs, one row per catalog run, is small enough to be held by every task.
    """
    versions = load_versions(spark, source_dir)
    held = (
        versions.where(F.col("deleted_at").isNull())
        .groupBy(F.col("run_at").alias("held_at"), F.col("owner_id").alias("holder"))
        .agg(F.count(F.lit(1)).alias("stored_filesets"), F.sum("total_bytes").cast("decimal(38,0)").alias("stored_bytes"))
    )
    force = runs(versions).select(F.col("run_at").alias("version_at"), "next_run")
    begun = F.col("version_at") <= F.col("imported_at")
    imports = (
        read_table(spark, source_dir, "fileset")
        .join(read_table(spark, source_dir, "event_log").toDF("creation_id", "imported_at"), "creation_id")
        .join(F.broadcast(force), begun & (F.col("next_run").isNull() | (F.col("imported_at") < F.col("next_run"))), "left")
    )
    found = imports.join(held, (F.col("version_at") == F.col("held_at")) & F.col("owner_id").eqNullSafe(F.col("holder")), "left")
    or_zero = lambda name, kind: F.when(F.col("version_at").isNotNull(), F.coalesce(name, F.lit(0).cast(kind))).alias(name)
    return found.select(
        F.col("id").alias("fileset_id"),
        "owner_id",
        "imported_at",
        "version_at",
        or_zero("stored_filesets", "bigint"),
        or_zero("stored_bytes", "decimal(38,0)"),
    )


#: log2 of the cells of an owner sketch (standard error 0.6 %), and the size of a quantile sketch (rank error 0.2 %).
OWNER_CELLS, QUANTILE_SIZE = 15, 1600


def summarise_versions(versions: DataFrame) -> DataFrame:
    """(run_at, owners, sizes): a sketch of the owners and one of the sizes of the active filesets of each version.

    Both have a bounded size and can be merged, so ranges of versions are
    answered without the versions, and a new version only adds a row.
    """
    active = F.col("deleted_at").isNull()
    return versions.groupBy("run_at").agg(
        F.hll_sketch_agg(F.when(active, F.col("owner_id")), OWNER_CELLS).alias("owners"),
        F.kll_sketch_agg_bigint(F.when(active, F.col("total_bytes").cast("bigint")), QUANTILE_SIZE).alias("sizes"),
    )


def range_estimates(summaries: DataFrame) -> DataFrame:
    """(from_run_at, to_run_at, owners, p50, p90, p99) for each two versions, from their summaries alone."""
    ends = summaries.select("run_at")
    ranges = ends.toDF("from_run_at").join(F.broadcast(ends.toDF("to_run_at")), F.col("from_run_at") <= F.col("to_run_at"))
    merged = (
        summaries.join(F.broadcast(ranges), F.col("run_at").between(F.col("from_run_at"), F.col("to_run_at")))
        .groupBy("from_run_at", "to_run_at")
        .agg(F.hll_union_agg("owners").alias("owners"), F.kll_merge_agg_bigint("sizes").alias("sizes"))
    )
    held = F.kll_sketch_get_n_bigint("sizes") > 0
    quantile = lambda q: F.when(held, F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)).cast("decimal(38,0)")).alias(f"p{round(q * 100)}")
    return merged.select(
        "from_run_at", "to_run_at", F.hll_sketch_estimate("owners").cast("double").alias("owners"), *map(quantile, (0.5, 0.9, 0.99))
    )


def size_sketch_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct owners and typical fileset sizes, estimated for any range of catalog versions."""
    return range_estimates(stored(summarise_versions(load_versions(spark, source_dir)), "version-summaries"))
