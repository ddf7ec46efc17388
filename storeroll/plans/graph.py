"""Filesets tied together by shared stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.operators.components import connected_components
from storeroll.plans.diagnostics import existing_members
from storeroll.sources.tables import SourceTables, load_sources


def sharing_edges(src: SourceTables) -> DataFrame:
    """One edge (u, v) from each other holder of a shared file to its smallest holder.

    A file held by k filesets gives k - 1 edges (a star), never the k^2
    pairs, which keeps a file held by very many filesets cheap. Most files
    are listed by one fileset only, and their entries are left out before any
    join has to sort them.
    """
    entries = src.filesetentry
    listed = entries.groupBy("originalfile").agg(F.min("fileset").alias("first"), F.max("fileset").alias("last"))
    shared = listed.where("first < last").select("originalfile").hint("shuffle_hash")
    tables = {"filesetentry": entries.join(shared, "originalfile", "left_semi"), "originalfile": src.originalfile, "fileset": src.fileset}
    holders = existing_members(SourceTables.from_frames(tables)).select("originalfile_id", "fileset_id")
    smallest = holders.groupBy("originalfile_id").agg(F.min("fileset_id").alias("v"))
    return (
        holders.join(smallest, "originalfile_id")
        .where(F.col("fileset_id") != F.col("v"))
        .select(F.col("fileset_id").alias("u"), "v")
        .distinct()
    )


def file_sharing_components(spark: SparkSession, src: SourceTables) -> DataFrame:
    labels = connected_components(spark, sharing_edges(src))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("fileset_id"), F.col("component").alias("component_id"), "component_size"
    )


def shared_file_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filesets that must move together because they share stored files."""
    return file_sharing_components(spark, load_sources(spark, source_dir))
