"""Graph components against a brute-force union-find, sketches against exact
counts, streaming counters against batch results across a restart, and the
typed snapshot."""

from __future__ import annotations

import os
import random
import shutil
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from storeroll.operators.components import connected_components
from storeroll.plans import analytics, anomalies, graph, snapshot
from storeroll.plans.diagnostics import existing_members
from storeroll.schemas import SOURCE_SCHEMAS
from storeroll.sources.tables import SchemaMismatchError, load_sources
from storeroll.streaming import counters


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    edges += [(1000, 1000 + i) for i in range(1, 50)]  # a hub
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r["node"]: r["component"] for r in connected_components(spark, df).collect()}
    want = {k: v for k, v in union_find([(u, v) for u, v in edges if u != v]).items()}
    assert got == want


def test_shared_file_components_match_brute_force(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    holders = {}
    for r in existing_members(src).select("originalfile_id", "fileset_id").collect():
        holders.setdefault(r[0], set()).add(r[1])
    edges = []
    for ids in holders.values():
        ids = sorted(ids)
        edges += [(ids[0], other) for other in ids[1:]]
    labels = union_find(edges)
    sizes = {}
    for root in labels.values():
        sizes[root] = sizes.get(root, 0) + 1
    want = {node: (root, sizes[root]) for node, root in labels.items()}
    got = {r[0]: (r[1], r[2]) for r in graph.shared_file_components(spark, odd_dir).collect()}
    assert got == want


def test_distinct_file_estimates_within_five_percent(spark, medium_dir):
    src = load_sources(spark, medium_dir)
    exact = {
        r[0]: r[1]
        for r in existing_members(src)
        .join(src.fileset.select(F.col("id").alias("fileset_id"), "group_id"), "fileset_id")
        .groupBy("group_id")
        .agg(F.count_distinct("originalfile_id"))
        .collect()
    }
    approx = {r[0]: r[1] for r in analytics.approx_distinct_files_by_group(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    for key, count in exact.items():
        assert abs(approx[key] - count) <= 0.05 * count


def test_quantiles_within_rank_tolerance(spark, medium_dir):
    totals = sorted(int(r[0]) for r in analytics.measures(load_sources(spark, medium_dir)).select("total_bytes").collect())
    row = analytics.approx_fileset_size_quantiles(spark, medium_dir).first()
    n = len(totals)
    import math

    for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == int(got)]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
    assert row["p50"] <= row["p90"] <= row["p99"]


def test_streaming_file_totals_survive_restart(spark, medium_dir, tmp_path):
    entries = spark.read.parquet(f"{medium_dir}/filesetentry.parquet")
    files = spark.read.parquet(f"{medium_dir}/originalfile.parquet")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    parts = entries.randomSplit([0.4, 0.3, 0.3], seed=7)
    paths = counters.StreamPaths(checkpoint=str(tmp_path / "ckpt"), sink=str(tmp_path / "sink"))

    def arrive(part, tag):
        staged = tmp_path / f"staged-{tag}"
        part.coalesce(2).write.parquet(str(staged))
        for i, piece in enumerate(sorted(staged.glob("part-*.parquet"))):
            shutil.copy(piece, incoming / f"{tag}-{i}.parquet")

    def run():
        stream = counters.read_table_stream(spark, str(incoming), "filesetentry", max_files_per_trigger=1)
        counters.run_until_caught_up(counters.file_totals_updates(stream, files), paths, "file_totals_test")

    # two parts, a restart, then the last part and a repeat of the first
    arrive(parts[0], "a")
    arrive(parts[1], "b")
    run()
    arrive(parts[2], "c")
    arrive(parts[0], "d")
    run()
    got = {r[0]: (r[1], int(r[2])) for r in counters.latest_values(spark, paths.sink, ["fileset_id"], ["source_file_count", "total_bytes"]).collect()}
    pairs = entries.select("fileset", "originalfile").distinct()
    batch = (
        pairs.join(files.select(F.col("id").alias("originalfile"), F.col("id").alias("f"), "size"), "originalfile", "left")
        .groupBy("fileset")
        .agg(F.count("f"), F.coalesce(F.sum("size"), F.lit(0)))
    )
    want = {r[0]: (r[1], int(r[2])) for r in batch.collect()}
    assert got == want


def test_streaming_events_match_batch(spark, odd_dir):
    got = {r[0]: r[1] for r in counters.streaming_event_counts(spark, odd_dir).collect()}
    events = spark.read.parquet(f"{odd_dir}/event_log.parquet")
    want = {r[0]: r[1] for r in events.groupBy(F.to_date("time")).count().collect()}
    assert got == want


def test_streams_count_files_with_old_times(spark, tmp_path):
    folder = tmp_path / "events"
    paths = counters.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "sink"))
    for day, age_days in ((1, 0), (2, 30)):
        rows = spark.createDataFrame([(day, datetime(2024, 1, day))], SOURCE_SCHEMAS["event_log"])
        rows.coalesce(1).write.mode("append").parquet(str(folder))
        for file in folder.glob("*.parquet"):
            if age_days and file not in seen:
                os.utime(file, (time.time() - age_days * 86400,) * 2)
        seen = set(folder.glob("*.parquet"))
        updates = counters.event_count_updates(counters.read_table_stream(spark, str(folder), "event_log"))
        counters.run_until_caught_up(updates, paths, f"old_files_{day}")
    assert counters.latest_values(spark, paths.sink, ["day"], ["events"]).count() == 2


def test_snapshot_counts_and_types(spark, small_dir):
    counts = {r[0]: r[1] for r in snapshot.source_snapshot(spark, small_dir).collect()}
    assert set(counts) == set(SOURCE_SCHEMAS)
    assert counts["fileset"] == spark.read.parquet(f"{small_dir}/fileset.parquet").count()


def test_wrong_type_fails(spark, tmp_path):
    from storeroll.sources.tables import read_table

    # A fileset table whose owner column is text: made up for the test.
    spark.createDataFrame([(1, "x", 2, 3)], "id bigint, owner_id string, group_id bigint, creation_id bigint").write.parquet(
        str(tmp_path / "fileset.parquet")
    )
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(tmp_path), "fileset")
    spark.createDataFrame([(1, 2)], "id bigint, owner_id bigint").write.parquet(str(tmp_path / "bad" / "fileset.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(tmp_path / "bad"), "fileset")


def test_anomalies_flag_only_known_filesets(spark, small_dir):
    found = anomalies.fileset_size_anomalies(spark, small_dir)
    ids = {r[0] for r in spark.read.parquet(f"{small_dir}/fileset.parquet").select("id").collect()}
    rows = found.collect()
    assert all(r["fileset_id"] in ids for r in rows)
    assert all(r["finding"] == "repeated" or abs(r["score"]) > anomalies.THRESHOLD for r in rows)

