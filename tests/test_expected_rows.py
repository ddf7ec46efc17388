"""Every report on the hand-built tables, against rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from storeroll.plans import anomalies, reclaim
from storeroll.schemas import CATALOG_TEXT, CATALOG_VERSION, SOURCE_SCHEMAS
from tests.fixtures import ROWS

SEEN = datetime(2024, 6, 1)
ANA = (10, "ana", "Ana", "Müller", 20, "lab")
# Made-up stored rows: fileset 1 is stale, 3 is marked deleted, 8 has vanished.
STORED = [
    (1, *ANA, datetime(2024, 1, 1, 10), 2, 3, 1, Decimal(1000000), '[{"name": "a.tif", "client_path": "/b/a.tif"}]', "[]", SEEN, SEEN, None),
    (3, 99, None, None, None, None, None, None, 0, 0, 0, Decimal(0), "[]", "[]", SEEN, SEEN, datetime(2024, 7, 1)),
    (8, *ANA, None, 1, 0, 0, Decimal(70), "[]", "[]", SEEN, SEEN, None),
]
RUN1, RUN2, RUN3 = datetime(2026, 1, 30), datetime(2026, 2, 2, 12), datetime(2026, 3, 1)
VERSIONS = [
    (1, RUN1, 1, 10, 20, 2, Decimal(100), RUN1, RUN1, None),
    (2, RUN1, 2, None, 20, 1, Decimal(50), RUN1, RUN1, None),
    (3, RUN2, 1, 10, 20, 2, Decimal(100), RUN1, RUN2, None),
    (4, RUN2, 2, None, 20, 1, Decimal(50), RUN1, RUN1, RUN2),
    (5, RUN2, 3, 11, 21, 1, Decimal(0), RUN2, RUN2, None),
    (6, RUN3, 1, 10, 20, 3, Decimal(150), RUN1, RUN3, None),
    (7, RUN3, 2, None, 20, 1, Decimal(50), RUN1, RUN3, None),
    (8, RUN3, 3, 11, 21, 1, Decimal(0), RUN2, RUN2, None),
]


def save(spark, folder, rows):
    for name, data in rows.items():
        schema = {"fileset_catalog": CATALOG_TEXT, "catalog_version": CATALOG_VERSION}.get(name) or SOURCE_SCHEMAS[name]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return save(spark, tmp_path_factory.mktemp("golden"), ROWS | {"fileset_catalog": STORED, "catalog_version": VERSIONS})


JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def in_order(rows):
    return sorted((tuple(row) for row in rows), key=lambda row: [(x is None, str(x) if isinstance(x, list) else x or 0) if not isinstance(x, (str, date)) else (False, str(x)) for x in row])


def test_space_that_copies_and_projects_hold(spark, tmp_path):
    rows = {
        "fileset": [(i, 1, 1, 1) for i in range(1, 7)],
        # 1 and 2 hold equal files, stored twice; 3 lists the files of 1; 4 has one pair twice; 5 shares file 14 with 6.
        "filesetentry": [(1, 10, "a"), (1, 11, "b"), (2, 12, "c"), (2, 13, "d"), (3, 10, "a"), (3, 11, "b"), (4, 10, "a"), (4, 12, "c"), (5, 14, "e"), (6, 14, "e"), (6, 15, "f")],
        "originalfile": [(10, "x", 5), (11, "y", 7), (12, "x", 5), (13, "y", 7), (14, "z", 100), (15, None, 9)],
        # 5 and 6 are in project 50 only; 2 is too, but also has an image outside any dataset.
        "image": [(20, 5), (21, 6), (22, 2), (23, 2)],
        "datasetimagelink": [(30, 20), (30, 21), (30, 22), (30, 22)],
        "dataset": [(30, "d")],
        "projectdatasetlink": [(50, 30), (50, 30)],
        "project": [(50, "p"), (51, "p")],
        "experimenter": [(1, "u", None, None)],
        "experimentergroup": [(1, "g")],
        "event_log": [(1, SEEN)],
    }
    folder = save(spark, tmp_path, rows)
    assert [tuple(r) for r in reclaim.duplicate_imports(spark, folder).collect()] == [(1, [1, 2, 3], 2, 12, 12)]
    assert in_order(reclaim.project_reclaimable_storage(spark, folder).collect()) == [(50, "p", 3, 2, 2, 109), (51, "p", 0, 0, 0, 0)]


def test_unusual_imports(spark):
    sizes = {1: [1000, 1100, 900, 1050, 100000], 2: [10, 10_000_000], 3: [500], 4: [777, 700, 777]}
    rows = [(owner * 10 + i, owner, owner, 1, Decimal(n)) for owner, values in sizes.items() for i, n in enumerate(values)]
    m = spark.createDataFrame(rows, "fileset_id bigint, owner_id bigint, group_id bigint, source_file_count bigint, total_bytes decimal(38,0)")
    found = {(r.finding, r.fileset_id) for r in anomalies.size_anomalies(m).where("scope != 'group'").collect()}
    assert found == {("large", 14), ("large", 21), ("repeated", 40), ("repeated", 42)}
    first = anomalies.size_anomalies(m).where("finding = 'large' AND scope = 'owner'").orderBy("value", ascending=False).first()
    assert (first.fileset_id, first.value, round(first.typical)) == (21, 10_000_000.0, 10)
