"""Where storage could be freed: data imported twice, and data that only one project uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.operators.files import summed_bytes, zero_bytes
from storeroll.operators.images import image_counts
from storeroll.plans.diagnostics import existing_members
from storeroll.plans.inventory import location_rows_of
from storeroll.sources.tables import load_sources


def duplicate_imports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of filesets with the same files by name and size, and the bytes their extra copies take.

    A fileset is known by its number of files, their summed size and two
    summed 64-bit hashes of its (name, size) pairs, so that no file list has
    to be built to compare large imports. Filesets with a file of unknown
    name or size are left out.
    """
    members = existing_members(load_sources(spark, source_dir))
    pair = [F.col("original_name"), F.col("size_bytes")]
    hashes = [F.xxhash64(*pair), F.xxhash64(F.lit("second"), *pair)]
    content = ["source_file_count", "total_bytes", "first_hash", "second_hash"]
    known = (
        members.groupBy("fileset_id")
        .agg(
            F.count(F.lit(1)).alias("source_file_count"),
            summed_bytes(F.col("size_bytes")).alias("total_bytes"),
            *(F.sum(h.cast("decimal(28,0)")).alias(name) for h, name in zip(hashes, content[2:], strict=True)),
            F.count_if(pair[0].isNull() | pair[1].isNull()).alias("unknown"),
        )
        .where("unknown = 0")
    )
    copies = (
        known.groupBy(*content)
        .agg(F.sort_array(F.collect_list("fileset_id")).alias("fileset_ids"))
        .where(F.size("fileset_ids") > 1)
        .withColumn("first_fileset_id", F.col("fileset_ids")[0])
    )
    stored = (
        copies.select("first_fileset_id", F.explode("fileset_ids").alias("fileset_id"))
        .join(members, "fileset_id")
        .groupBy("first_fileset_id", "originalfile_id")
        .agg(F.max("size_bytes").alias("size"))
        .groupBy("first_fileset_id")
        .agg(summed_bytes(F.col("size")).alias("stored_bytes"))
    )
    return copies.join(stored, "first_fileset_id").select(
        "first_fileset_id",
        "fileset_ids",
        "source_file_count",
        "total_bytes",
        (F.col("stored_bytes") - F.col("total_bytes")).cast("decimal(38,0)").alias("extra_bytes"),
    )


def project_reclaimable_storage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes that deleting each project with its data would free, without what is also used elsewhere.

    A fileset can go with a project when all its images sit in datasets, all
    of them of this project alone; a file can go when every fileset that
    lists it can.
    """
    src = load_sources(spark, source_dir)
    filesets = src.fileset.select(F.col("id").alias("fileset_id"))
    places = location_rows_of(src).select("fileset_id", "project_id").distinct().join(filesets, "fileset_id", "left_semi")
    loose = image_counts(src.image, src.datasetimagelink).where("uncontained_image_count > 0").select("fileset_id")
    removable = (
        places.groupBy("fileset_id")
        .agg(F.count(F.lit(1)).alias("places"), F.max("project_id").alias("project_id"))
        .where("places = 1 AND project_id IS NOT NULL")
        .join(loose, "fileset_id", "left_anti")
        .select("fileset_id", "project_id")
    )
    freed = (
        existing_members(src)
        .join(removable, "fileset_id", "left")
        .groupBy("originalfile_id")
        .agg(
            F.max("size_bytes").alias("size"),
            F.count_if(F.col("project_id").isNull()).alias("kept"),
            F.min("project_id").alias("project_id"),
            F.max("project_id").alias("last_project_id"),
        )
        .where("kept = 0 AND project_id = last_project_id")
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("freed_files"), summed_bytes(F.col("size")).alias("freed_bytes"))
    )
    used = places.groupBy("project_id").agg(F.count(F.lit(1)).alias("filesets"))
    gone = removable.groupBy("project_id").agg(F.count(F.lit(1)).alias("removable_filesets"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return (
        src.project.select(F.col("id").alias("project_id"), "name")
        .join(used, "project_id", "left")
        .join(gone, "project_id", "left")
        .join(freed, "project_id", "left")
        .select(
            "project_id",
            "name",
            count("filesets"),
            count("removable_filesets"),
            count("freed_files"),
            F.coalesce("freed_bytes", zero_bytes()).alias("freed_bytes"),
        )
    )
