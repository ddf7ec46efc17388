"""The storage record of every fileset, and the flat tables it is made of.

The inventory is three independent rollups, each reduced to one row per
fileset before they meet, so files, images and locations never multiply
each other:

    filesetentry ⋈ originalfile -> member files -> count, bytes, file list
    image, marked by datasetimagelink        -> image counts
    image ⋈ link ⋈ dataset -> ⟕ project link ⟕ project -> location list
    fileset ⟕ owner ⟕ group ⟕ event, then ⟕ the three rollups

Every fileset row is kept, with zero counts and empty lists when it has no
files, images or locations.  Each list is one value of one row; for very
large imports the flat forms (:func:`file_members_of`,
:func:`location_rows_of`) carry the same content row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.operators import attribution, files, images, locations
from storeroll.schemas import INVENTORY, INVENTORY_COLUMNS, LOCATIONS
from storeroll.sources.tables import SourceTables, load_sources


def file_members_of(src: SourceTables) -> DataFrame:
    return files.file_members(src.filesetentry, src.originalfile)


def location_rows_of(src: SourceTables) -> DataFrame:
    return locations.location_rows(
        src.image, src.datasetimagelink, src.dataset, src.projectdatasetlink, src.project
    )


def attribution_of(src: SourceTables) -> DataFrame:
    return attribution.fileset_attribution(src.fileset, src.experimenter, src.experimentergroup, src.event_log)


def build_inventory(src: SourceTables, source_files: str = "list") -> DataFrame:
    """The 14-column inventory of ``storeroll.schemas.INVENTORY``, one row per fileset.

    ``source_files`` names another form of the file lists, one of ``files.FORMS``:
    JSON text, or a digest, which is enough to compare very long ones.
    """
    rollup, no_files = files.FORMS[source_files]
    file_part = rollup(file_members_of(src))
    image_part = images.image_counts(src.image, src.datasetimagelink)
    location_part = locations.location_rollup(location_rows_of(src))
    # One list may hold millions of files, and joins copy what they sort. So the lists come
    # last and stream past the other columns of their share of filesets, kept in a hash table.
    joined = (
        attribution_of(src)
        .join(image_part, "fileset_id", "left")
        .join(location_part, "fileset_id", "left")
        .hint("shuffle_hash")
        .join(file_part, "fileset_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "fileset_id",
        "owner_id",
        "username",
        "firstname",
        "lastname",
        "group_id",
        "group_name",
        "imported_at",
        F.coalesce("source_file_count", zero).alias("source_file_count"),
        F.coalesce("image_count", zero).alias("image_count"),
        F.coalesce("uncontained_image_count", zero).alias("uncontained_image_count"),
        F.coalesce("total_bytes", files.zero_bytes()).alias("total_bytes"),
        F.coalesce("source_files", no_files()).alias("source_files"),
        F.coalesce("locations", F.array().cast(LOCATIONS)).alias("locations"),
    )


def file_summary(src: SourceTables) -> DataFrame:
    """Files, bytes and owner per fileset, without images or locations."""
    owner = src.experimenter.select(F.col("id").alias("owner_id"), F.col("omename").alias("username"))
    totals = files.file_totals(file_members_of(src))
    return (
        src.fileset.select(F.col("id").alias("fileset_id"), "owner_id")
        .join(owner, "owner_id", "left")
        .join(totals, "fileset_id", "left")
        .select(
            "fileset_id",
            "owner_id",
            "username",
            F.coalesce("source_file_count", F.lit(0).cast("bigint")).alias("source_file_count"),
            F.coalesce("total_bytes", files.zero_bytes()).alias("total_bytes"),
        )
    )


def fileset_totals(src: SourceTables) -> DataFrame:
    """(fileset_id, source_file_count, total_bytes) for every existing fileset."""
    totals = files.file_totals(file_members_of(src))
    return (
        src.fileset.select(F.col("id").alias("fileset_id"))
        .join(totals, "fileset_id", "left")
        .select(
            "fileset_id",
            F.coalesce("source_file_count", F.lit(0).cast("bigint")).alias("source_file_count"),
            F.coalesce("total_bytes", files.zero_bytes()).alias("total_bytes"),
        )
    )


def ordered_inventory(inventory: DataFrame) -> DataFrame:
    """The inventory sorted by fileset id, for presentation."""
    return inventory.orderBy("fileset_id")


# Jobs over a folder of source tables -------------------------------------------------


def fileset_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """One storage record per fileset: owner, group, import time, files, bytes, images, locations."""
    return build_inventory(load_sources(spark, source_dir))


def fileset_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many files and bytes each fileset holds and who owns it."""
    return file_summary(load_sources(spark, source_dir))


def file_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat list of each fileset's distinct member files, with the path and size used."""
    return file_members_of(load_sources(spark, source_dir))


def fileset_location_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat list of the distinct project/dataset paths of each fileset's images."""
    return location_rows_of(load_sources(spark, source_dir))


def uncontained_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Images that sit in no dataset, with the fileset they came from."""
    src = load_sources(spark, source_dir)
    return images.uncontained_images(src.image, src.datasetimagelink)


def image_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Images and uncontained images per fileset value."""
    src = load_sources(spark, source_dir)
    return images.image_counts(src.image, src.datasetimagelink)


def fileset_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owner, group and import time of every fileset."""
    return attribution_of(load_sources(spark, source_dir))


__all__ = [
    "INVENTORY",
    "INVENTORY_COLUMNS",
    "build_inventory",
    "file_summary",
    "fileset_totals",
    "ordered_inventory",
]
