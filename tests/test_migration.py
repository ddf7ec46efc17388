"""Migration batches, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from storeroll.plans import migration
from tests.fixtures import ROWS, golden_sources

LIMIT = 1000


def check_batches(units, batch_of, limit):
    """Each unit has a batch, none is too large, and no two would fit into one."""
    assert batch_of.keys() == units.keys()
    held = defaultdict(list)
    for unit, batch in batch_of.items():
        held[batch].append(units[unit])
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in held.values())
    least = sorted(map(sum, held.values()))[:2]
    assert len(least) < 2 or sum(least) > limit


CHANCE = random.Random(4)


@pytest.mark.parametrize(
    "sizes",
    [
        [],
        [0, 0, 0],
        [5000],
        [0, 1001],  # the larger one stays alone
        [0, 1000],
        [500] * 7,
        [501, 501, 499],
        [1, 2, 4, 8, 16, 32, 64, 125, 250, 500],
        [600, 700, 300, 100],
        [CHANCE.choice([0, 1, 3, 40, 333, 334, 500, 999, 1000, 1001, 10**30]) for _ in range(400)],
        [CHANCE.randrange(1, 300) for _ in range(701)],
    ],
    ids=str,
)
def test_no_two_batches_fit_into_one(spark, sizes):
    units = {i * 7 - 20: size for i, size in enumerate(sizes)}
    rows = spark.createDataFrame([(i, Decimal(size)) for i, size in units.items()], "unit_id bigint, unit_bytes decimal(38,0)")
    found = migration.pack_units(rows, LIMIT).collect()
    assert len(found) == len(units)
    check_batches(units, {row.unit_id: row.batch for row in found}, LIMIT)


def test_filesets_that_share_files_are_one_unit(spark):
    """1 and 3 meet through 2; sizes count once, unknown and negative ones as nothing; rows repeat."""
    rows = ROWS | {
        "fileset": [(i, None, None, None) for i in (1, 2, 3, 4, 5)] + [(5, None, None, None)],
        "originalfile": [(100, "a", 10), (101, "b", 5), (102, "c", None), (103, "d", -7), (104, "e", 3)],
        "filesetentry": [(1, 100, "x"), (1, 100, "y"), (2, 100, None), (2, 101, None), (3, 101, None), (3, 102, None)]
        + [(4, 103, None), (4, 104, None), (4, 104, None), (4, None, None), (5, 999, None), (77, 104, None), (77, 100, None)],
    }
    found = migration.migration_units(spark, golden_sources(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 15), (2, 1, 15), (3, 1, 15), (4, 4, 3), (5, 5, 0)]


def test_batches_of_the_exported_tables(spark, small_dir):
    found = migration.migration_batches(spark, small_dir).collect()
    assert len(found) == spark.read.parquet(f"{small_dir}/fileset.parquet").count() == len({r.fileset_id for r in found})
    assert len({(r.unit_id, r.unit_bytes, r.batch) for r in found}) == len({r.unit_id for r in found})
    check_batches({r.unit_id: int(r.unit_bytes) for r in found}, {r.unit_id: r.batch for r in found}, migration.BATCH_BYTES)
