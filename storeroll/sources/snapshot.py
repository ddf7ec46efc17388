"""A consistent snapshot of the eleven source tables.

Each table is read under its declared column types (a missing column or a
type that does not fit fails before anything is written) and written as
Parquet below one snapshot folder.  The snapshot is published by a marker
file written only after all eleven tables have committed, so a reader
either sees the whole snapshot or none of it.  Later runs read the
snapshot instead of the live source, which keeps every query of a run on
the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from storeroll.sources import fs
from storeroll.sources.tables import SourceTables, read_parquet_table

MARKER = "_SNAPSHOT_COMPLETE"


def write_snapshot(src: SourceTables, target: str) -> str:
    """Write every source table below ``target`` and publish the snapshot."""
    spark = src[SOURCE_TABLES[0]].sparkSession
    target = target.rstrip("/")
    for name in SOURCE_TABLES:
        src[name].write.mode("errorifexists").parquet(f"{target}/{name}")
    fs.write_text(spark, f"{target}/{MARKER}", "\n".join(SOURCE_TABLES) + "\n")
    return target


def is_complete(spark: SparkSession, folder: str) -> bool:
    return fs.exists(spark, f"{folder.rstrip('/')}/{MARKER}")


def load_snapshot(spark: SparkSession, folder: str) -> SourceTables:
    """The tables of a published snapshot; fails when the snapshot is incomplete."""
    folder = folder.rstrip("/")
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"no complete snapshot at {folder}")
    return SourceTables(lambda name: read_parquet_table(spark, f"{folder}/{name}", SOURCE_SCHEMAS[name], name))


def snapshot_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, row_count) of every table of a published snapshot."""
    snap = load_snapshot(spark, folder)
    parts = [snap[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in SOURCE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
