"""Results stay exact when one key holds a third of the rows.

The tables are made up for the test: one import holds a third of all
entries and images, one user owns a third of the filesets, one dataset
holds a third of the links and one file is listed by a third of the
filesets.  Shuffle partitions are few, so the hot keys share tasks with
everything else.
"""

from __future__ import annotations

import io
import random
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import datetime, timedelta

import pytest

from storeroll.operators.files import file_rollup
from storeroll.plans import analytics, graph, history, inventory
from storeroll.schemas import CATALOG_VERSION, SOURCE_SCHEMAS
from storeroll.sources.tables import load_sources


def made_up_tables():
    rng = random.Random(11)
    filesets = [(i, 1 if i % 3 == 0 else rng.randrange(2, 40), rng.randrange(5), i) for i in range(1, 301)]
    entries, images, links = [], [], []
    for n in range(3000):
        fs = 1 if n % 3 == 0 else rng.randrange(1, 301)
        fid = 7 if n % 9 == 1 else rng.randrange(1, 2500)
        entries.append((fs, fid if n % 50 else None, f"/d/{rng.randrange(4)}/{fid}"))
    for n in range(2000):
        images.append((n, 1 if n % 3 == 0 else rng.randrange(1, 320)))
        for _ in range(rng.randrange(3)):
            links.append((5 if rng.random() < 0.34 else rng.randrange(1, 60), n))
    return {
        "fileset": filesets,
        "filesetentry": entries,
        "originalfile": [(i, f"f{i}.TIF" if i % 2 else f"f{i}.tif", rng.choice([None, 0, -1, rng.randrange(10**9)])) for i in range(1, 2400)],
        "image": images,
        "datasetimagelink": links,
        "dataset": [(i, f"d{i}") for i in range(1, 55)],
        "projectdatasetlink": [(1 if i % 3 == 0 else i % 7, i) for i in range(1, 60)],
        "project": [(i, f"p{i}") for i in range(0, 6)],
        "experimenter": [(i, f"u{i}", "F", None) for i in range(0, 35)],
        "experimentergroup": [(i, f"g{i}") for i in range(4)],
        "event_log": [(i, datetime(2020, 1, 1) + timedelta(days=i)) for i in range(1, 290)],
    }


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    target = tmp_path_factory.mktemp("skewed")
    for name, rows in made_up_tables().items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(3).write.parquet(str(target / f"{name}.parquet"))
    return str(target)


def inventory_rows(tables):
    """The storage record of each fileset, by plain loops: (owner, group, import time, files, images, loose images, bytes, file list, locations)."""
    names = {table: dict(row[:2] for row in tables[table]) for table in ("dataset", "project", "experimenter", "experimentergroup", "event_log")}
    files = {row[0]: row[1:] for row in tables["originalfile"]}
    paths, datasets, projects, placed = defaultdict(dict), defaultdict(set), defaultdict(set), defaultdict(set)
    for fileset, file, path in tables["filesetentry"]:
        if file in files:
            paths[fileset][file] = min(path, paths[fileset].get(file, path))
    for dataset, image in tables["datasetimagelink"]:
        datasets[image].add(dataset)
    for project, dataset in tables["projectdatasetlink"]:
        projects[dataset].add(project if project in names["project"] else None)
    images = defaultdict(list)
    for image, fileset in tables["image"]:
        images[fileset].append(image)
        placed[fileset] |= {(p, d) for d in datasets[image] if d in names["dataset"] for p in projects[d] or {None}}
    records = {}
    for fileset, owner, group, event in tables["fileset"]:
        held = sorted(paths[fileset].items())
        records[fileset] = (
            (owner, names["experimenter"].get(owner)),
            (group, names["experimentergroup"].get(group)),
            names["event_log"].get(event),
            len(held),
            len(images[fileset]),
            sum(not datasets[image] for image in images[fileset]),
            sum(files[file][1] or 0 for file, _ in held),
            [(files[file][0], path) for file, path in held],
            [(p, names["project"].get(p), d, names["dataset"][d]) for p, d in sorted(placed[fileset], key=lambda x: (x[0] is None, x[0] or 0, x[1]))],
        )
    return records


@pytest.fixture
def few_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_inventory_under_skew(spark, skewed_dir, few_partitions):
    found = {
        r.fileset_id: (
            (r.owner_id, r.username),
            (r.group_id, r.group_name),
            r.imported_at,
            r.source_file_count,
            r.image_count,
            r.uncontained_image_count,
            r.total_bytes,
            [tuple(x) for x in r.source_files],
            [tuple(x) for x in r.locations],
        )
        for r in inventory.fileset_inventory(spark, skewed_dir).collect()
    }
    assert found == inventory_rows(made_up_tables())


def plan_of(df):
    """The physical plan as text, from the last step to the first."""
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as for tables too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_file_lists_are_joined_last_and_unsorted(spark, skewed_dir, no_small_tables):
    joins = [line for line in plan_of(inventory.fileset_inventory(spark, skewed_dir)).splitlines() if "Join" in line]
    assert "ShuffledHashJoin" in joins[0] and "LeftOuter" in joins[0]


def test_only_shared_files_tie_filesets(spark, skewed_dir, no_small_tables):
    """Entries of files that one fileset lists are left out before a join sorts them."""
    plan = plan_of(graph.sharing_edges(load_sources(spark, skewed_dir)))
    assert [line for line in plan.splitlines() if "ShuffledHashJoin [originalfile#" in line and "LeftSemi" in line]


def test_file_list_keeps_its_order_across_runs(spark):
    ids = [-5000, -1, 0, 1, 4095, 4096, 9000, 10**12]
    members = spark.createDataFrame(
        [(1, i, f"/{i}", str(i), 1) for i in reversed(ids)] + [(2, 4096, None, None, None)],
        "fileset_id bigint, originalfile_id bigint, client_path string, original_name string, size_bytes bigint",
    )
    found = {r.fileset_id: (r.source_file_count, r.total_bytes, [tuple(x) for x in r.source_files]) for r in file_rollup(members).collect()}
    assert found == {1: (8, 8, [(str(i), f"/{i}") for i in ids]), 2: (1, 0, [(None, None)])}


def test_totals_under_skew(spark, skewed_dir, few_partitions):
    records = inventory_rows(made_up_tables())
    owners, projects, groups = defaultdict(lambda: [0, 0, 0, 0]), defaultdict(lambda: [0, 0]), defaultdict(list)
    for fileset, (owner, group, _, files, images, _, size, _, places) in records.items():
        owners[owner] = [x + y for x, y in zip(owners[owner], (1, files, images, size))]
        groups[group].append((-size, fileset))
        for project in {place[:2] for place in places}:
            projects[project] = [x + y for x, y in zip(projects[project], (1, size))]
    found = {((r.owner_id, r.username), r.filesets, r.source_files, r.images, r.total_bytes) for r in analytics.storage_by_owner(spark, skewed_dir).collect()}
    assert found == {(owner, *totals) for owner, totals in owners.items()}
    assert {tuple(r) for r in analytics.storage_by_project(spark, skewed_dir).collect()} == {(*p, *totals) for p, totals in projects.items()}
    top = {(r.group_id, r.group_name, r.rank, r.fileset_id, r.total_bytes) for r in analytics.top_filesets_per_group(spark, skewed_dir).collect()}
    assert top == {(*g, i, f, -size) for g, rows in groups.items() for i, (size, f) in enumerate(sorted(rows)[:5], 1)}


def test_components_under_skew(spark, skewed_dir):
    rows = graph.shared_file_components(spark, skewed_dir).collect()
    by_component = {}
    for r in rows:
        by_component.setdefault(r["component_id"], []).append(r["fileset_id"])
    for component, members in by_component.items():
        assert component == min(members)
        assert all(r["component_size"] == len(by_component[r["component_id"]]) for r in rows if r["component_id"] == component)
    # file 7 is listed by a third of the entries, so fileset 1 shares with many filesets
    assert any(1 in members and len(members) > 50 for members in by_component.values())


@pytest.mark.parametrize("job", [history.catalog_history, history.catalog_timeline])
def test_versions_are_not_dealt_out_by_run(spark, tmp_path, no_small_tables, job):
    spark.createDataFrame([], CATALOG_VERSION).write.parquet(str(tmp_path / "catalog_version.parquet"))
    assert "SortMergeJoin" not in plan_of(job(spark, str(tmp_path)))
