"""Storage by the folders that files came from on the users' machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.operators.files import summed_bytes
from storeroll.plans.diagnostics import existing_members
from storeroll.sources.tables import load_sources


def folder_totals(members: DataFrame) -> DataFrame:
    """(folder, depth, files, total_bytes) for each folder with a file of ``members`` (client_path, size_bytes) below it.

    Paths are cut at slashes and backslashes, and empty pieces are dropped.
    ``folder`` is '' for the top, which holds every file with a path; files
    without a path make up one row with a null folder.

    Files are first added up by the folder that holds them, so one row per
    folder, not per file, is repeated for the folders above it.
    """
    pieces = F.filter(F.split("client_path", r"[/\\]"), lambda piece: piece != "")
    held = members.groupBy(F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(0))).alias("pieces")).agg(
        F.count(F.lit(1)).alias("files"), summed_bytes(F.col("size_bytes")).alias("total_bytes")
    )
    above = held.select("*", F.explode_outer(F.sequence(F.lit(0), F.size("pieces"))).alias("depth"))
    folder = F.array_join(F.slice("pieces", F.lit(1), F.col("depth")), "/")
    return above.groupBy(folder.alias("folder"), F.col("depth").cast("bigint").alias("depth")).agg(
        F.sum("files").alias("files"), F.sum("total_bytes").cast("decimal(38,0)").alias("total_bytes")
    )


def storage_by_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and bytes below each folder of the client paths, at every depth."""
    return folder_totals(existing_members(load_sources(spark, source_dir)))
