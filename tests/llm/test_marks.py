"""The table of fingerprints."""

from __future__ import annotations

import numpy as np
import pytest

from storeroll.llm.marks import Marks

SIZES = (1 << 15, 1 << 18, 1 << 20)


@pytest.mark.parametrize("count, size", [(0, SIZES[0]), (5000, SIZES[0]), (20_000, SIZES[1]), (400_000, SIZES[2])])
def test_a_fuller_table_is_built_larger(spark, count, size):
    rows = spark.range(count).selectExpr("xxhash64(id) AS hash")
    marks = Marks(rows, SIZES)
    assert marks.size == size
    added = np.array([row.hash for row in rows.collect()], np.int64).view(np.uint64)
    assert marks.found(added).all()
    others = np.random.default_rng(1).integers(0, 1 << 64, 20_000, np.uint64)
    assert marks.found(others).mean() <= (0.26 if count < 400_000 else 0.35)
