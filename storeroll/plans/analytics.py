"""Storage analytics over the inventory: chargeback, growth, top lists, sketches.

All of them read the same per-fileset measures as the inventory (owner,
group, import time, counts, attributed bytes) but skip the nested lists
they do not need, so no file or location list is ever built just to be
thrown away.  Rollups by owner, group or project rely on Spark's map-side
partial aggregation: a hot owner or project is one partial row per map task
by the time it is shuffled.  Top lists use a row-number window with a limit,
which Spark runs as a partial per-task limit before the shuffle, so a group
holding a third of all filesets sends at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroll.functions.names import file_extension
from storeroll.operators import files, images
from storeroll.operators.files import summed_bytes
from storeroll.plans.diagnostics import existing_members
from storeroll.plans.inventory import file_members_of, fileset_totals, location_rows_of
from storeroll.sources.tables import SourceTables, load_sources

def zero():
    return F.lit(0).cast("bigint")

# Relative standard deviation of the distinct-count sketches: 1% keeps every
# estimate well within 5% of the exact count (five standard deviations).
SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


#: Where an attribute of a fileset is looked up: table, the fileset's column that names its row, and its column there.
LOOKUPS = {
    "username": ("experimenter", "owner_id", "omename"),
    "group_name": ("experimentergroup", "group_id", "name"),
    "imported_at": ("event_log", "creation_id", "time"),
}


def measures(src: SourceTables, *attributes: str) -> DataFrame:
    """Filesets with owner and group ids, file count and attributed bytes, and the named attributes.

    ``attributes`` are keys of LOOKUPS, image_count and
    uncontained_image_count; tables that none of them needs are not read.
    """
    rows = src.fileset.withColumnRenamed("id", "fileset_id").join(
        files.file_totals(file_members_of(src)), "fileset_id", "left"
    )
    for name in attributes:
        if name in LOOKUPS:
            table, key, column = LOOKUPS[name]
            rows = rows.join(src[table].select(F.col("id").alias(key), F.col(column).alias(name)), key, "left")
    counts = [name for name in attributes if name not in LOOKUPS]
    if counts:
        rows = rows.join(images.image_counts(src.image, src.datasetimagelink), "fileset_id", "left")
    return rows.select(
        "fileset_id",
        "owner_id",
        "group_id",
        *(name for name in attributes if name in LOOKUPS),
        F.coalesce("source_file_count", zero()).alias("source_file_count"),
        *(F.coalesce(name, zero()).alias(name) for name in counts),
        F.coalesce("total_bytes", files.zero_bytes()).alias("total_bytes"),
    )


def _sum_bytes(col: str = "total_bytes"):
    return F.coalesce(F.sum(col), files.zero_bytes()).cast("decimal(38,0)")


# Selections of the inventory -----------------------------------------------------------


def empty_filesets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filesets with neither member files nor images."""
    m = measures(load_sources(spark, source_dir), "username", "imported_at", "image_count")
    return m.where((F.col("source_file_count") == 0) & (F.col("image_count") == 0)).select(
        "fileset_id", "owner_id", "username", "imported_at"
    )


def filesets_without_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filesets that hold files but produced no image."""
    m = measures(load_sources(spark, source_dir), "image_count")
    return m.where((F.col("source_file_count") > 0) & (F.col("image_count") == 0)).select(
        "fileset_id", "source_file_count", "total_bytes"
    )


def unplaced_filesets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filesets whose images all sit outside any dataset."""
    m = measures(load_sources(spark, source_dir), "image_count", "uncontained_image_count")
    return m.where(
        (F.col("image_count") > 0) & (F.col("uncontained_image_count") == F.col("image_count"))
    ).select("fileset_id", "image_count", "total_bytes")


# Rollups ------------------------------------------------------------------------------


def storage_by_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed storage, files and images per owner."""
    m = measures(load_sources(spark, source_dir), "username", "image_count")
    return m.groupBy("owner_id").agg(
        F.any_value("username").alias("username"),
        F.count(F.lit(1)).alias("filesets"),
        F.sum("source_file_count").cast("bigint").alias("source_files"),
        F.sum("image_count").cast("bigint").alias("images"),
        _sum_bytes().alias("total_bytes"),
    )


def storage_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed storage per owning group, with its number of distinct owners."""
    m = measures(load_sources(spark, source_dir), "group_name")
    return m.groupBy("group_id").agg(
        F.any_value("group_name").alias("group_name"),
        F.count(F.lit(1)).alias("filesets"),
        F.count_distinct("owner_id").alias("owners"),
        _sum_bytes().alias("total_bytes"),
    )


def owner_group_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed storage per pair of owner and group, to find data that sits in another group's quota."""
    m = measures(load_sources(spark, source_dir), "username", "group_name")
    return m.groupBy("owner_id", "group_id").agg(
        F.any_value("username").alias("username"),
        F.any_value("group_name").alias("group_name"),
        F.count(F.lit(1)).alias("filesets"),
        _sum_bytes().alias("total_bytes"),
    )


def _located(src: SourceTables, key: str, name: str) -> DataFrame:
    """Distinct (fileset, key, name) of existing filesets' locations, with their bytes."""
    rows = location_rows_of(src).select("fileset_id", key, name).distinct()
    # fileset_totals has one row per existing fileset, so the inner join also
    # drops locations of filesets that do not exist.
    return rows.join(fileset_totals(src).select("fileset_id", "total_bytes"), "fileset_id", "inner")


def storage_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed storage of the filesets located in each project (null: no project)."""
    rows = _located(load_sources(spark, source_dir), "project_id", "project_name")
    return rows.groupBy("project_id").agg(
        F.any_value("project_name").alias("project_name"),
        F.count(F.lit(1)).alias("filesets"),
        _sum_bytes().alias("total_bytes"),
    )


def storage_by_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed storage of the filesets located in each dataset."""
    rows = _located(load_sources(spark, source_dir), "dataset_id", "dataset_name")
    return rows.groupBy("dataset_id").agg(
        F.any_value("dataset_name").alias("dataset_name"),
        F.count(F.lit(1)).alias("filesets"),
        _sum_bytes().alias("total_bytes"),
    )


def _import_month():
    return F.trunc(F.to_date("imported_at"), "month")


def storage_by_import_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filesets, files and attributed bytes per calendar month of import."""
    m = measures(load_sources(spark, source_dir), "imported_at")
    return m.groupBy(_import_month().alias("month")).agg(
        F.count(F.lit(1)).alias("filesets"),
        F.sum("source_file_count").cast("bigint").alias("source_files"),
        _sum_bytes().alias("total_bytes"),
    )


def storage_by_owner_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filesets, files and attributed bytes per owner and calendar month of import.

    The chargeback view of a period: one row per (owner_id, month) with at
    least one import; a null owner and a null import month are groups of
    their own.
    """
    m = measures(load_sources(spark, source_dir), "username", "imported_at")
    return m.groupBy("owner_id", _import_month().alias("month")).agg(
        F.any_value("username").alias("username"),
        F.count(F.lit(1)).alias("filesets"),
        F.sum("source_file_count").cast("bigint").alias("source_files"),
        _sum_bytes().alias("total_bytes"),
    )


def monthly_bytes(src: SourceTables) -> DataFrame:
    """(month, month_bytes) over filesets with a known import time."""
    m = measures(src, "imported_at").where(F.col("imported_at").isNotNull())
    return m.groupBy(_import_month().alias("month")).agg(_sum_bytes().alias("month_bytes"))


def storage_growth_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of attributed bytes by import month.

    The window runs over the monthly totals, one row per month with an
    import, so its single partition holds only as many rows as the
    repository has months of history.
    """
    months = monthly_bytes(load_sources(spark, source_dir))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "month", "month_bytes", F.sum("month_bytes").over(running).cast("decimal(38,0)").alias("cumulative_bytes")
    )


def storage_growth_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of each group's monthly imported bytes, and next month's forecast.

    Months k = 0..K run from the first to the last import month of the whole
    inventory; months without imports count as 0.  The sums the normal
    equations need over those zero months follow from K alone, so only
    months with imports are aggregated:  with n = K + 1,
    S_k = K(K+1)/2 and S_kk = K(K+1)(2K+1)/6, slope =
    (n S_ky - S_k S_y) / (n S_kk - S_k^2) and intercept = (S_y - slope S_k) / n.
    """
    src = load_sources(spark, source_dir)
    m = measures(src, "imported_at")
    bounds = m.where(F.col("imported_at").isNotNull()).agg(
        F.min(_import_month()).alias("first"), F.max(_import_month()).alias("last")
    ).first()
    groups = m.select("group_id").distinct()
    if bounds["first"] is None:
        return groups.select(
            "group_id",
            F.lit(None).cast("double").alias("slope"),
            F.lit(None).cast("double").alias("intercept"),
            F.lit(None).cast("double").alias("forecast_bytes"),
        )
    first = bounds["first"]
    big_k = (bounds["last"].year - first.year) * 12 + bounds["last"].month - first.month
    k = (F.year(_import_month()) - first.year) * 12 + F.month(_import_month()) - first.month
    sums = (
        m.where(F.col("imported_at").isNotNull())
        .groupBy("group_id")
        .agg(
            F.sum(F.col("total_bytes").cast("double")).alias("sy"),
            F.sum(F.col("total_bytes").cast("double") * k).alias("sky"),
        )
    )
    n = float(big_k + 1)
    sk = big_k * (big_k + 1) / 2.0
    skk = big_k * (big_k + 1) * (2 * big_k + 1) / 6.0
    sy = F.coalesce(F.col("sy"), F.lit(0.0))
    sky = F.coalesce(F.col("sky"), F.lit(0.0))
    if big_k == 0:
        slope = intercept = forecast = F.lit(None).cast("double")
    else:
        slope = (F.lit(n) * sky - F.lit(sk) * sy) / F.lit(n * skk - sk * sk)
        intercept = (sy - slope * F.lit(sk)) / F.lit(n)
        forecast = intercept + slope * F.lit(float(big_k + 1))
    return groups.join(sums, groups["group_id"].eqNullSafe(sums["group_id"]), "left").select(
        groups["group_id"],
        slope.alias("slope"),
        intercept.alias("intercept"),
        forecast.alias("forecast_bytes"),
    )


# Top lists ----------------------------------------------------------------------------

TOP_FILESETS = 100
TOP_FILES = 100
TOP_PER_GROUP = 5


def top_filesets_by_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 largest filesets by attributed bytes."""
    m = measures(load_sources(spark, source_dir), "username", "group_name")
    order = [F.col("total_bytes").desc(), F.col("fileset_id").asc()]
    top = m.orderBy(*order).limit(TOP_FILESETS)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "fileset_id",
        "username",
        "group_name",
        "source_file_count",
        "total_bytes",
    )


def top_filesets_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest filesets of each owning group."""
    m = measures(load_sources(spark, source_dir), "username", "group_name")
    per_group = Window.partitionBy("group_id").orderBy(F.col("total_bytes").desc(), F.col("fileset_id").asc())
    return (
        m.select("group_id", "fileset_id", "group_name", "username", "total_bytes", F.row_number().over(per_group).alias("rank"))
        .where(F.col("rank") <= TOP_PER_GROUP)
        .select("group_id", F.col("rank").cast("int").alias("rank"), "fileset_id", "group_name", "username", "total_bytes")
    )


def top_files_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 largest stored files, with how many fileset values list them."""
    src = load_sources(spark, source_dir)
    order = [F.col("size").desc(), F.col("originalfile_id").asc()]
    top = (
        src.originalfile.where(F.col("size").isNotNull())
        .select(F.col("id").alias("originalfile_id"), "name", "size")
        .orderBy(*order)
        .limit(TOP_FILES)
    )
    holders = (
        src.filesetentry.select(F.col("originalfile").alias("originalfile_id"), F.col("fileset").alias("fileset_id"))
        .join(F.broadcast(top.select("originalfile_id")), "originalfile_id", "left_semi")
        .distinct()
        .groupBy("originalfile_id")
        .agg(F.count(F.lit(1)).alias("fileset_count"))
    )
    return top.join(holders, "originalfile_id", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "originalfile_id",
        "name",
        "size",
        F.coalesce("fileset_count", zero()).alias("fileset_count"),
    )


def storage_by_extension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored files and bytes per lower-case file-name extension."""
    src = load_sources(spark, source_dir)
    listed = (
        src.filesetentry.select(F.col("originalfile").alias("id"), F.col("fileset").alias("fileset_id"))
        .where(F.col("id").isNotNull())
        .join(src.fileset.select(F.col("id").alias("fileset_id")), "fileset_id", "left_semi")
        .select("id")
        .distinct()
    )
    stored = src.originalfile.join(listed, "id", "left_semi")
    return stored.groupBy(file_extension(F.col("name")).alias("extension")).agg(
        F.count(F.lit(1)).alias("files"), summed_bytes(F.col("size")).alias("total_bytes")
    )


# Sketches -----------------------------------------------------------------------------


def approx_distinct_files_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct member files over each group's filesets (HyperLogLog++)."""
    src = load_sources(spark, source_dir)
    grouped = existing_members(src).select("fileset_id", "originalfile_id").join(
        src.fileset.select(F.col("id").alias("fileset_id"), "group_id"), "fileset_id"
    )
    return grouped.groupBy("group_id").agg(
        F.approx_count_distinct("originalfile_id", SKETCH_RSD).cast("double").alias("distinct_files")
    )


def approx_distinct_owners_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct owners of the filesets located in each project."""
    src = load_sources(spark, source_dir)
    located = (
        location_rows_of(src)
        .where(F.col("project_id").isNotNull())
        .select("fileset_id", "project_id")
        .distinct()
        .join(src.fileset.select(F.col("id").alias("fileset_id"), "owner_id"), "fileset_id")
    )
    return located.groupBy("project_id").agg(
        F.approx_count_distinct("owner_id", SKETCH_RSD).cast("double").alias("owners")
    )


def approx_fileset_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fileset bytes."""
    totals = fileset_totals(load_sources(spark, source_dir))
    q = F.percentile_approx("total_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return totals.agg(q.alias("q")).select(
        F.col("q")[0].cast("decimal(38,0)").alias("p50"),
        F.col("q")[1].cast("decimal(38,0)").alias("p90"),
        F.col("q")[2].cast("decimal(38,0)").alias("p99"),
    )
