"""Consistency and clean-up reports over the source tables.

They find what the inventory silently skips or cannot attribute: dangling
references, orphaned files, images and datasets, repeated entries, files
without a size, shared files.  Every report is a plain DataFrame plan; the
anti and semi joins de-duplicate the referenced keys first, so a hot key of
the referencing table never meets more than one row on the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.operators.files import linked_entries, summed_bytes
from storeroll.plans.inventory import file_members_of
from storeroll.sources.tables import SourceTables, load_sources

# (referencing table, column, referenced table): the ten references of the export.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("fileset", "owner_id", "experimenter"),
    ("fileset", "group_id", "experimentergroup"),
    ("fileset", "creation_id", "event_log"),
    ("filesetentry", "fileset", "fileset"),
    ("filesetentry", "originalfile", "originalfile"),
    ("image", "fileset", "fileset"),
    ("datasetimagelink", "parent", "dataset"),
    ("datasetimagelink", "child", "image"),
    ("projectdatasetlink", "parent", "project"),
    ("projectdatasetlink", "child", "dataset"),
)


def _ids(df: DataFrame, name: str = "id") -> DataFrame:
    return df.select(F.col("id").alias(name))


def existing_members(src: SourceTables) -> DataFrame:
    """Member files of filesets that exist."""
    return file_members_of(src).join(_ids(src.fileset, "fileset_id"), "fileset_id", "left_semi")


def dangling_counts(src: SourceTables, table: str, column: str, target: str) -> DataFrame:
    """One row: rows and distinct values of ``table.column`` matching no ``target.id``.

    Values are counted per value before the anti join (a map-side partial
    aggregation), so a value held by a third of the rows is one row by the
    time it is shuffled.
    """
    values = (
        src[table]
        .select(F.col(column).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dangling = values.join(_ids(src[target], "value"), "value", "left_anti")
    return dangling.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("dangling_rows"),
        F.count(F.lit(1)).alias("dangling_values"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "dangling_rows", "dangling_values")


def dangling_references_of(src: SourceTables) -> DataFrame:
    parts = [dangling_counts(src, t, c, target) for t, c, target in REFERENCES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct values of each of the ten references that point to missing rows."""
    return dangling_references_of(load_sources(spark, source_dir))


def negative_size_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files with a negative size, with the existing filesets that list them."""
    src = load_sources(spark, source_dir)
    negative = src.originalfile.where(F.col("size") < 0).select(
        F.col("id").alias("originalfile_id"), "name", "size"
    )
    holders = (
        linked_entries(src.filesetentry)
        .select("originalfile_id", "fileset_id")
        .join(negative.select("originalfile_id"), "originalfile_id", "left_semi")
        .join(_ids(src.fileset, "fileset_id"), "fileset_id", "left_semi")
        .distinct()
        .groupBy("originalfile_id")
        .agg(F.sort_array(F.collect_list("fileset_id")).alias("fileset_ids"))
    )
    return negative.join(holders, "originalfile_id", "left").select(
        "originalfile_id",
        "name",
        "size",
        F.coalesce("fileset_ids", F.array().cast("array<bigint>")).alias("fileset_ids"),
    )


def unattributed_filesets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filesets whose owner, group or creation event is null or missing."""
    src = load_sources(spark, source_dir)

    def marker(df: DataFrame, key: str, flag: str) -> DataFrame:
        # ids are unique in their tables, so the marker join keeps one row per fileset
        return df.select(F.col("id").alias(key), F.lit(True).alias(flag))

    joined = (
        src.fileset.select(F.col("id").alias("fileset_id"), "owner_id", "group_id", "creation_id")
        .join(marker(src.experimenter, "owner_id", "_owner"), "owner_id", "left")
        .join(F.broadcast(marker(src.experimentergroup, "group_id", "_group")), "group_id", "left")
        .join(marker(src.event_log, "creation_id", "_event"), "creation_id", "left")
    )

    def problem(key: str, flag: str):
        return F.when(F.col(key).isNull(), F.lit("null")).when(F.col(flag).isNull(), F.lit("missing"))

    return (
        joined.select(
            "fileset_id",
            problem("owner_id", "_owner").alias("owner_problem"),
            problem("group_id", "_group").alias("group_problem"),
            problem("creation_id", "_event").alias("event_problem"),
        )
        .where(F.col("owner_problem").isNotNull() | F.col("group_problem").isNotNull() | F.col("event_problem").isNotNull())
    )


def images_by_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct existing images linked to each dataset, and the filesets they come from."""
    src = load_sources(spark, source_dir)
    linked = (
        src.datasetimagelink.select(F.col("parent").alias("dataset_id"), F.col("child").alias("image_id"))
        .distinct()
        .join(src.image.select(F.col("id").alias("image_id"), F.col("fileset").alias("fileset_id")), "image_id")
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("images"), F.count_distinct("fileset_id").alias("filesets"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        src.dataset.select(F.col("id").alias("dataset_id"), "name")
        .join(linked, "dataset_id", "left")
        .select(
            "dataset_id",
            "name",
            F.coalesce("images", zero).alias("images"),
            F.coalesce("filesets", zero).alias("filesets"),
        )
    )


def dropped_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fileset, entries the inventory ignores because their file is null or missing.

    Entries are counted per fileset and file first, so a file or a fileset
    with very many rows meets the file ids as few.
    """
    src = load_sources(spark, source_dir)
    entries = (
        src.filesetentry.groupBy("fileset", "originalfile")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(_ids(src.fileset, "fileset"), "fileset", "left_semi")
    )
    known = src.originalfile.select(F.col("id").alias("originalfile"), F.lit(True).alias("_known"))
    named = F.col("originalfile").isNotNull()
    per_fileset = (
        entries.join(known, "originalfile", "left")
        .groupBy("fileset")
        .agg(
            F.coalesce(F.sum(F.when(~named, F.col("n"))), F.lit(0)).cast("bigint").alias("null_file_rows"),
            F.coalesce(F.sum(F.when(named & F.col("_known").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing_file_rows"),
            F.sum("n").alias("entry_rows"),
        )
    )
    return per_fileset.where((F.col("null_file_rows") + F.col("missing_file_rows")) > 0).select(
        F.col("fileset").alias("fileset_id"), "null_file_rows", "missing_file_rows", "entry_rows"
    )


def shared_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Existing files listed by two or more distinct fileset values."""
    src = load_sources(spark, source_dir)
    holders = (
        linked_entries(src.filesetentry)
        .select("originalfile_id", "fileset_id")
        .distinct()
        .groupBy("originalfile_id")
        .agg(F.count(F.lit(1)).alias("fileset_count"), F.sort_array(F.collect_list("fileset_id")).alias("fileset_ids"))
        .where(F.col("fileset_count") >= 2)
    )
    return src.originalfile.select(F.col("id").alias("originalfile_id"), "name", "size").join(
        holders, "originalfile_id", "inner"
    )


def orphan_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored files that no entry names."""
    src = load_sources(spark, source_dir)
    named = linked_entries(src.filesetentry).select("originalfile_id").distinct()
    return src.originalfile.select(F.col("id").alias("originalfile_id"), "name", "size").join(
        named, "originalfile_id", "left_anti"
    )


def orphan_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Images whose fileset is null or does not exist."""
    src = load_sources(spark, source_dir)
    images = src.image.select(F.col("id").alias("image_id"), F.col("fileset").alias("fileset_id"))
    no_fileset = images.where(F.col("fileset_id").isNull()).withColumn("reason", F.lit("no_fileset"))
    missing = (
        images.where(F.col("fileset_id").isNotNull())
        .join(_ids(src.fileset, "fileset_id"), "fileset_id", "left_anti")
        .select("image_id", "fileset_id", F.lit("missing_fileset").alias("reason"))
    )
    return no_fileset.unionByName(missing)


def duplicate_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """(fileset, file) pairs listed more than once, with their distinct client paths."""
    src = load_sources(spark, source_dir)
    return (
        linked_entries(src.filesetentry)
        .groupBy("fileset_id", "originalfile_id")
        .agg(F.count(F.lit(1)).alias("entry_rows"), F.count_distinct("clientpath").alias("distinct_paths"))
        .where(F.col("entry_rows") >= 2)
    )


def unknown_size_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Existing filesets with member files of unknown size."""
    src = load_sources(spark, source_dir)
    return (
        existing_members(src)
        .groupBy("fileset_id")
        .agg(
            F.count_if(F.col("size_bytes").isNull()).alias("files_without_size"),
            F.count(F.lit(1)).alias("source_file_count"),
        )
        .where(F.col("files_without_size") > 0)
    )


def multi_project_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datasets linked into two or more existing projects."""
    src = load_sources(spark, source_dir)
    projects = (
        src.projectdatasetlink.select(F.col("child").alias("dataset_id"), F.col("parent").alias("project_id"))
        .join(_ids(src.project, "project_id"), "project_id", "left_semi")
        .distinct()
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("project_count"), F.sort_array(F.collect_list("project_id")).alias("project_ids"))
        .where(F.col("project_count") >= 2)
    )
    names = src.dataset.select(F.col("id").alias("dataset_id"), F.col("name").alias("dataset_name"))
    return projects.join(names, "dataset_id", "left").select("dataset_id", "dataset_name", "project_count", "project_ids")


def orphan_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datasets no project link names, with their image-link counts."""
    src = load_sources(spark, source_dir)
    links = (
        src.datasetimagelink.select(F.col("parent").alias("dataset_id"))
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("image_links"))
    )
    return (
        src.dataset.select(F.col("id").alias("dataset_id"), "name")
        .join(src.projectdatasetlink.select(F.col("child").alias("dataset_id")), "dataset_id", "left_anti")
        .join(links, "dataset_id", "left")
        .select("dataset_id", "name", F.coalesce("image_links", F.lit(0).cast("bigint")).alias("image_links"))
    )


def physical_storage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed bytes against bytes stored once, and how many files are shared."""
    src = load_sources(spark, source_dir)
    per_file = existing_members(src).groupBy("originalfile_id").agg(
        F.count(F.lit(1)).alias("holders"), F.max("size_bytes").alias("size")
    )
    return per_file.agg(
        summed_bytes(F.col("size").cast("decimal(20,0)") * F.col("holders")).alias("attributed_bytes"),
        summed_bytes(F.col("size")).alias("physical_bytes"),
        F.count_if(F.col("holders") >= 2).alias("shared_files"),
    )
