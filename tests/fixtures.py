"""Small hand-built source tables with known results.

The rows are made up for the tests.  Fileset 1 has a repeated entry with two
paths, an entry with no file and one whose file is missing; file 101 is
listed by filesets 1 and 2; image 200 has two links, image 201 links to a
dataset with no project link, image 205 has no fileset and a link row has
a dangling child; dataset 302 has links to an existing and to missing
projects; fileset 3 resolves no owner, group or event.
"""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from storeroll.schemas import SOURCE_SCHEMAS
from storeroll.sources.tables import SourceTables

ROWS = {
    "fileset": [(1, 10, 20, 30), (2, 10, 20, None), (3, 99, None, None), (4, 11, 20, 31)],
    "filesetentry": [
        (1, 101, "/x/é.tif"),
        (1, 100, "/z/a.tif"),
        (1, 100, "/b/a.tif"),
        (1, None, "/x/none"),
        (1, 999, "/x/gone"),
        (2, 101, None),
        (4, 102, "/x/n.log"),
    ],
    "originalfile": [(100, "a.tif", 2000000), (101, "é.tif", 250000), (102, "n.log", None)],
    "image": [(200, 1), (201, 1), (202, 1), (203, 2), (204, 4), (205, None)],
    "datasetimagelink": [(300, 200), (301, 200), (300, 201), (302, 201), (399, 203), (302, 204), (300, 205)],
    "dataset": [(300, "d0"), (301, "d1"), (302, "d2")],
    "projectdatasetlink": [(401, 301), (400, 301), (401, 302), (498, 302), (499, 302)],
    "project": [(400, "p0"), (401, "p1")],
    "experimenter": [(10, "ana", "Ana", "Müller"), (11, "bo", "Bo", None)],
    "experimentergroup": [(20, "lab")],
    "event_log": [(30, datetime(2024, 1, 1, 10, 0, 0)), (31, datetime(2024, 2, 1, 0, 0, 0, 123456))],
}


def golden_sources(spark, rows=None) -> SourceTables:
    """The tables as Arrow data, which Spark keeps in the plan, so that no Python worker starts for a few rows."""

    def frame(name, data):
        schema = SOURCE_SCHEMAS[name]
        return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, row)) for row in data], to_arrow_schema(schema)), schema)

    return SourceTables.from_frames({name: frame(name, data) for name, data in (rows or ROWS).items()})


def loc(project_id, dataset_id):
    names = {400: "p0", 401: "p1", 300: "d0", 301: "d1", 302: "d2"}
    return {
        "project_id": project_id,
        "project_name": names.get(project_id),
        "dataset_id": dataset_id,
        "dataset_name": names[dataset_id],
    }


EXPECTED = {
    1: dict(
        owner_id=10, username="ana", group_name="lab", imported_at=datetime(2024, 1, 1, 10, 0, 0),
        source_file_count=2, image_count=3, uncontained_image_count=1, total_bytes=2250000,
        source_files=[{"name": "a.tif", "client_path": "/b/a.tif"}, {"name": "é.tif", "client_path": "/x/é.tif"}],
        locations=[loc(400, 301), loc(401, 301), loc(401, 302), loc(None, 300), loc(None, 302)],
    ),
    2: dict(
        owner_id=10, username="ana", group_name="lab", imported_at=None,
        source_file_count=1, image_count=1, uncontained_image_count=0, total_bytes=250000,
        source_files=[{"name": "é.tif", "client_path": None}], locations=[],
    ),
    3: dict(
        owner_id=99, username=None, group_name=None, imported_at=None,
        source_file_count=0, image_count=0, uncontained_image_count=0, total_bytes=0,
        source_files=[], locations=[],
    ),
    4: dict(
        owner_id=11, username="bo", group_name="lab", imported_at=datetime(2024, 2, 1, 0, 0, 0, 123456),
        source_file_count=1, image_count=1, uncontained_image_count=0, total_bytes=0,
        source_files=[{"name": "n.log", "client_path": "/x/n.log"}], locations=[loc(401, 302), loc(None, 302)],
    ),
}
