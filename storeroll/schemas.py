"""Declared column types of the source tables, the inventory and the catalog.

Every source table is read under these types; a missing column or a column
whose stored type does not fit fails the read (see ``storeroll.sources``).
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
TS = T.TimestampNTZType()
BYTES = T.DecimalType(38, 0)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The eleven source tables, with only the columns the inventory reads.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "fileset": _struct(("id", LONG), ("owner_id", LONG), ("group_id", LONG), ("creation_id", LONG)),
    "filesetentry": _struct(("fileset", LONG), ("originalfile", LONG), ("clientpath", STRING)),
    "originalfile": _struct(("id", LONG), ("name", STRING), ("size", LONG)),
    "image": _struct(("id", LONG), ("fileset", LONG)),
    "datasetimagelink": _struct(("parent", LONG), ("child", LONG)),
    "dataset": _struct(("id", LONG), ("name", STRING)),
    "projectdatasetlink": _struct(("parent", LONG), ("child", LONG)),
    "project": _struct(("id", LONG), ("name", STRING)),
    "experimenter": _struct(("id", LONG), ("omename", STRING), ("firstname", STRING), ("lastname", STRING)),
    "experimentergroup": _struct(("id", LONG), ("name", STRING)),
    "event_log": _struct(("id", LONG), ("time", TS)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

SOURCE_FILE = T.StructType([
    T.StructField("name", STRING, True),
    T.StructField("client_path", STRING, True),
])

LOCATION = T.StructType([
    T.StructField("project_id", LONG, True),
    T.StructField("project_name", STRING, True),
    T.StructField("dataset_id", LONG, True),
    T.StructField("dataset_name", STRING, True),
])

SOURCE_FILES = T.ArrayType(SOURCE_FILE, True)
LOCATIONS = T.ArrayType(LOCATION, True)

# The storage record of one fileset, in output order.
INVENTORY = T.StructType([
    T.StructField("fileset_id", LONG, False),
    T.StructField("owner_id", LONG, True),
    T.StructField("username", STRING, True),
    T.StructField("firstname", STRING, True),
    T.StructField("lastname", STRING, True),
    T.StructField("group_id", LONG, True),
    T.StructField("group_name", STRING, True),
    T.StructField("imported_at", TS, True),
    T.StructField("source_file_count", LONG, False),
    T.StructField("image_count", LONG, False),
    T.StructField("uncontained_image_count", LONG, False),
    T.StructField("total_bytes", BYTES, False),
    T.StructField("source_files", SOURCE_FILES, False),
    T.StructField("locations", LOCATIONS, False),
])

INVENTORY_COLUMNS: tuple[str, ...] = tuple(f.name for f in INVENTORY.fields)

# The 13 values a sync copies from the inventory into the catalog.
PAYLOAD_COLUMNS: tuple[str, ...] = INVENTORY_COLUMNS[1:]

SEEN_COLUMNS: tuple[str, ...] = ("first_seen_at", "last_seen_at", "deleted_at")

# The catalog as kept by the Parquet store: the inventory plus seen times.
CATALOG = T.StructType(
    list(INVENTORY.fields)
    + [T.StructField(name, TS, True) for name in SEEN_COLUMNS]
)

CATALOG_COLUMNS: tuple[str, ...] = tuple(f.name for f in CATALOG.fields)

# The catalog as a relational table keeps both lists as JSON array text.
CATALOG_TEXT = T.StructType([
    T.StructField(f.name, STRING, True) if f.name in ("source_files", "locations") else f
    for f in CATALOG.fields
])

# All published versions of a catalog, one below the other; run_at names the version.
CATALOG_VERSION = T.StructType([
    T.StructField("id", LONG, False),
    T.StructField("run_at", TS, False),
    T.StructField("fileset_id", LONG, False),
    T.StructField("owner_id", LONG, True),
    T.StructField("group_id", LONG, True),
    T.StructField("source_file_count", LONG, False),
    T.StructField("total_bytes", BYTES, False),
    T.StructField("first_seen_at", TS, False),
    T.StructField("last_seen_at", TS, False),
    T.StructField("deleted_at", TS, True),
])
