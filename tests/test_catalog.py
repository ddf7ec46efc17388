"""Catalog merge outcomes, the versioned store and the sync and dry-run jobs."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeroll.operators import files
from storeroll.plans.inventory import build_inventory
from storeroll.schemas import CATALOG, CATALOG_COLUMNS, SOURCE_FILES
from tests.fixtures import golden_sources

T0 = datetime(2024, 1, 1)
T1 = datetime(2025, 1, 1)


def prior_catalog(spark, inventory):
    """Stored rows for filesets 1, 3, 8 and 9 (see the merge table in the tests below)."""
    rows = {r["fileset_id"]: r.asDict() for r in inventory.collect()}
    stale = dict(rows[1], username="stale", total_bytes=Decimal(1), first_seen_at=T0, last_seen_at=T0, deleted_at=None)
    revived = dict(rows[3], username="old", first_seen_at=T0, last_seen_at=T0, deleted_at=T0)
    kept = dict(rows[2], fileset_id=8, first_seen_at=T0, last_seen_at=T0, deleted_at=None)
    gone = dict(rows[2], fileset_id=9, first_seen_at=T0, last_seen_at=T0, deleted_at=T0)
    return spark.createDataFrame([tuple(r[c] for c in CATALOG_COLUMNS) for r in (stale, revived, kept, gone)], CATALOG)


def test_digests_tell_file_lists_apart(spark):
    """Equal lists have equal digests; another order, a null in another place or a missing file changes them."""
    a, b = ("a.tif", None), (None, "a.tif")
    lists = [[a, b], [b, a], [a, a], [a], [b], [], None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lists * 2)], T.StructType().add("i", T.IntegerType()).add("source_files", SOURCE_FILES))
    found = [r[0] for r in rows.orderBy("i").select(files.list_digest(F.col("source_files"))).collect()]
    assert found[: len(lists)] == found[len(lists) :]
    assert len(set(found)) == len(lists)
    assert found[-1] is None


def test_changes_are_found_without_building_file_lists(spark):
    """The list of a very large import would not fit into a task that also compares it."""
    src = golden_sources(spark)
    digests = build_inventory(src, source_files="digest")
    whole = build_inventory(src).withColumn("source_files", files.list_digest(F.col("source_files")))
    assert sorted(map(str, digests.collect())) == sorted(map(str, whole.collect()))
    assert "client_path" not in str(digests.schema["source_files"].dataType)
