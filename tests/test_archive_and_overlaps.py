"""Plans over large groups, similar imports, import sessions and growth, on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from storeroll.plans import growth, history, overlaps, series
from storeroll.schemas import CATALOG_VERSION, SOURCE_SCHEMAS
from storeroll.streaming import counters, sessions


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    """Imports share popular files, some are exact copies, one holds a third of all rows."""
    chance = random.Random(2)
    contents = {i: {chance.randrange(9) for _ in range(chance.randrange(1, 12))} for i in range(1, 60)}
    contents |= {i: {1} for i in range(60, 75)} | {80: set(range(200)), 81: set(range(1, 150)), -5: contents[5] - {min(contents[5])}}
    rows = [(f, f * 1000 + item, None, f"n{item // 2}", item % 2) for f, items in contents.items() for item in items]
    rows += [(f, f * 1000 + 500, None, None, 3) for f in contents] + [(1, 1900 + item, "again", f"n{item // 2}", item % 2) for item in contents[1]]
    members = spark.createDataFrame(rows, "fileset_id bigint, originalfile_id bigint, client_path string, original_name string, size_bytes bigint")
    expected = set()
    for (a, x), (b, y) in combinations(sorted(contents.items()), 2):
        if x != y and 2 * len(x & y) > len(x | y):
            expected.add((a, b, len(x & y), len(x - y), len(y - x)))
    assert len(expected) > 20
    found = overlaps.overlapping_filesets(members).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_sessions_across_batches_and_restarts(spark, tmp_path):
    """An import 8 hours after the last one belongs to its session, a later one doesn't; late events join two sessions."""
    start = datetime(2024, 3, 30, 20)  # clocks change during the next night in some zones
    hours = {1: 0, 2: 8, 3: 16.001, 4: 30, 5: 23, 6: -9000, 7: 1}
    save(spark, tmp_path, "fileset", [(i, None if i == 7 else 10, 1, i) for i in hours] + [(8, 10, 1, 99), (9, 10, 1, 1)], SOURCE_SCHEMAS["fileset"])
    paths = counters.StreamPaths(f"{tmp_path}/checkpoint", f"{tmp_path}/sink")
    at = lambda i: start + timedelta(hours=hours[i])
    for part, expected in (
        ([1, 2, 3, 4], {(10, at(1), at(2), 3), (10, at(3), at(3), 1), (10, at(4), at(4), 1)}),
        ([5, 6, 7], {(10, at(1), at(2), 3), (10, at(3), at(4), 3), (10, at(6), at(6), 1), (None, at(7), at(7), 1)}),
    ):
        save(spark, tmp_path, "event_log", [(i, at(i)) for i in part], SOURCE_SCHEMAS["event_log"])
        for _ in range(2):  # a restart without new events changes nothing
            assert {tuple(row) for row in sessions.import_sessions(spark, str(tmp_path), paths).collect()} == expected


RUNS = [datetime(2026, 1, day) for day in (1, 10, 20)]


def test_what_owners_stored_at_an_import(spark, tmp_path):
    times = [RUNS[0] - timedelta(microseconds=1), RUNS[0], RUNS[1] - timedelta(microseconds=1), RUNS[1], datetime(2030, 1, 1)]
    save(spark, tmp_path, "event_log", list(enumerate(times)), SOURCE_SCHEMAS["event_log"])
    save(spark, tmp_path, "fileset", [(i, None if i == 3 else 10, 1, i) for i in range(5)] + [(9, 10, 1, None)], SOURCE_SCHEMAS["fileset"])
    versions = [(1, 0, 10, 5, None), (2, 0, 10, 7, RUNS[0]), (1, 1, 10, 6, None), (3, 1, None, 8, None), (4, 1, None, 9, None), (1, 2, 11, 6, None)]
    rows = [(i, RUNS[run], f, owner, 1, 1, Decimal(size), RUNS[0], RUNS[run], gone) for i, (f, run, owner, size, gone) in enumerate(versions)]
    save(spark, tmp_path, "catalog_version", rows, CATALOG_VERSION)
    assert {tuple(row) for row in history.storage_at_event(spark, str(tmp_path)).collect()} == {
        (0, 10, times[0], None, None, None),
        (1, 10, times[1], RUNS[0], 1, 5),
        (2, 10, times[2], RUNS[0], 1, 5),
        (3, None, times[3], RUNS[1], 2, 17),
        (4, 10, times[4], RUNS[2], 0, 0),
    }


def test_estimates_of_ranges_come_from_summaries(spark):
    """Versions of very different size; the second has no active fileset."""
    counts = [3000, 40, 500]
    rows = [(RUNS[v], i % 700 or None, Decimal(i * i), RUNS[0] if v == 1 else None) for v, n in enumerate(counts) for i in range(n)]
    versions = spark.createDataFrame(rows, "run_at timestamp_ntz, owner_id bigint, total_bytes decimal(38,0), deleted_at timestamp_ntz")
    summaries = history.summarise_versions(versions)
    assert summaries.columns == ["run_at", "owners", "sizes"] and summaries.count() == 3
    found = {(RUNS.index(r.from_run_at), RUNS.index(r.to_run_at)): r for r in history.range_estimates(summaries).collect()}
    assert sorted(found) == [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]
    assert (found[1, 1].owners, found[1, 1].p50) == (0, None)
    for (first, last), row in found.items():
        sizes = sorted(r[2] for r in rows if RUNS[first] <= r[0] <= RUNS[last] and r[3] is None)
        owners = {r[1] for r in rows if RUNS[first] <= r[0] <= RUNS[last] and r[3] is None} - {None}
        assert abs(row.owners - len(owners)) <= 0.05 * len(owners)
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert not sizes or abs(sizes.index(value) + 1 - share * len(sizes)) <= 0.01 * len(sizes) + 1


@pytest.mark.parametrize(
    "counts, expected",
    [
        ([3, 3, 3], None),
        ([0, 0, 4, 4], (2, 0.0, 4.0, 1.0)),
        ([1, 0, 0, 1], (1, 1.0, 1 / 3, 1 / 3)),  # as good as a break before the last month, and earlier
        ([10**9, 10**9, 10**9 + 1], (2, 1e9, 1e9 + 1, 1.0)),
        ([5], None),
    ],
)
def test_clearest_break(counts, expected):
    found = growth.clearest_break(counts)
    assert found == (expected and pytest.approx(expected))


def test_series_with_missing_files(spark):
    names = {
        1: ["a_1.tif", "A_0002.TIF", "a_5.tif", "a_7.tif", "a_7.tif", "b1.tif", "b2.tif", None, "none.tif", "c9"],
        2: ["t1_z3.ome.tif", "t1_z5.ome.tif", "x.1", "x.5", "8", "10", "9" * 19, "n" + "0" * 17 + "1", "n3", "line\n1 a", "line\n3 a"],
    }
    rows = [(fileset, name) for fileset, some in names.items() for name in some]
    found = series.missing_numbers(series.numbered(spark.createDataFrame(rows, "fileset_id bigint, original_name string"))).collect()
    assert {(r.fileset_id, r.series, r.found, r.missing, tuple(map(tuple, r.gaps))) for r in found} == {
        (1, "a_#.tif", 4, 3, ((3, 4), (6, 6))),
        (2, "t1_z#.ome.tif", 2, 1, ((4, 4),)),
        (2, "#", 2, 1, ((9, 9),)),
        (2, "n#", 2, 1, ((2, 2),)),
        (2, "line\n# a", 2, 1, ((2, 2),)),
    }
