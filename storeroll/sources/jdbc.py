"""JDBC sources and the relational catalog sink.

Reads: every source table is read with ``spark.read.jdbc`` split into
``num_partitions`` id ranges, so executors read in parallel and Catalyst
pushes the column list and filters into the database's SQL.  Parallel reads
are separate transactions, so point them at an export or a quiet replica
(or take a :mod:`storeroll.sources.snapshot` first) when the source changes
while the job runs.

Writes: the gated inventory is written to a staging table by the executors
(lists as JSON text), then one statement merges the staged rows into the
catalog table inside one transaction, which commits or rolls back as a
whole.  The merge follows the catalog rules of :mod:`storeroll.operators.merge`:
new ids are inserted with both seen times set to the run time, known ids
take every payload value from the run, keep first_seen_at, set last_seen_at
and clear deleted_at, and ids missing from the run are left alone.  The
statement is written for PostgreSQL (``INSERT ... ON CONFLICT``, ``jsonb``
lists); other databases need their own ``merge_statement``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.functions.nested import records_json
from storeroll.schemas import CATALOG_TEXT, PAYLOAD_COLUMNS, SOURCE_SCHEMAS, SOURCE_TABLES
from storeroll.sources.tables import SourceTables, conform

# Column that splits each source table into id ranges for parallel reads;
# entries go by file, since one fileset may hold a tenth of them.
SPLIT_COLUMNS: dict[str, str] = {
    "fileset": "id",
    "filesetentry": "originalfile",
    "originalfile": "id",
    "image": "id",
    "datasetimagelink": "child",
    "dataset": "id",
    "projectdatasetlink": "child",
    "project": "id",
    "experimenter": "id",
    "experimentergroup": "id",
    "event_log": "id",
}


#: Times without zone stay so, and rows are fetched in portions instead of a whole range at once.
READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
PARTITIONS = 64


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    properties: Mapping[str, str],
    split_column: str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read ``columns`` of ``table``, split into id ranges of ``split_column``."""
    props = READ_OPTIONS | dict(properties)
    if split_column and num_partitions > 1:
        bounds = spark.read.jdbc(
            url, f"(SELECT min({split_column}) AS lo, max({split_column}) AS hi FROM {table}) bounds", properties=props
        ).first()
        if bounds["lo"] is not None:
            df = spark.read.jdbc(
                url,
                table,
                column=split_column,
                lowerBound=int(bounds["lo"]),
                upperBound=int(bounds["hi"]) + 1,
                numPartitions=num_partitions,
                properties=props,
            )
            return df.select(*columns)
    return spark.read.jdbc(url, table, properties=props).select(*columns)


def load_jdbc_sources(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    table_names: Mapping[str, str] | None = None,
    num_partitions: int = PARTITIONS,
) -> SourceTables:
    """The eleven source tables read over JDBC; ``table_names`` maps our names to the database's."""
    names = dict(table_names or {})

    def load(name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[name]
        raw = read_jdbc_table(
            spark, url, names.get(name, name), schema.fieldNames(), properties, SPLIT_COLUMNS.get(name), num_partitions
        )
        return conform(raw, schema, name)

    return SourceTables(load, names=SOURCE_TABLES)


def read_jdbc_catalog(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str], num_partitions: int = PARTITIONS
) -> DataFrame:
    """The catalog table, lists as JSON text (restore them with ``plans.catalog.restore_lists``)."""
    exact = {"customSchema": "total_bytes DECIMAL(38,0)"} | dict(properties)
    raw = read_jdbc_table(spark, url, table, CATALOG_TEXT.fieldNames(), exact, "fileset_id", num_partitions)
    return conform(raw, CATALOG_TEXT, table)


def staged_rows(inventory: DataFrame) -> DataFrame:
    """The inventory with both lists as JSON text, ready for a relational table."""
    return inventory.select(
        *[
            records_json(F.col(c)).alias(c) if c in ("source_files", "locations") else F.col(c)
            for c in inventory.columns
        ]
    )


def merge_statement(target: str, staging: str, run_ts: datetime, key: str = "fileset_id") -> str:
    """PostgreSQL statement merging the staged rows into ``target`` at ``run_ts``."""
    stamp = f"TIMESTAMP '{run_ts.isoformat(sep=' ')}'"
    lists = {"source_files", "locations"}
    values = [f"{c}::jsonb" if c in lists else c for c in PAYLOAD_COLUMNS]
    insert_columns = ", ".join([key, *PAYLOAD_COLUMNS, "first_seen_at", "last_seen_at", "deleted_at"])
    select_values = ", ".join([key, *values, stamp, stamp, "NULL"])
    updates = ", ".join(
        [f"{c} = EXCLUDED.{c}" for c in PAYLOAD_COLUMNS] + [f"last_seen_at = {stamp}", "deleted_at = NULL"]
    )
    return (
        f"INSERT INTO {target} ({insert_columns}) SELECT {select_values} FROM {staging} "
        f"ON CONFLICT ({key}) DO UPDATE SET {updates}"
    )


def run_in_transaction(spark: SparkSession, url: str, properties: Mapping[str, str], statements: Sequence[str]) -> None:
    """Run ``statements`` over one JDBC connection as one transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
        finally:
            stmt.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def write_catalog_jdbc(
    spark: SparkSession,
    inventory: DataFrame,
    url: str,
    properties: Mapping[str, str],
    target: str,
    staging: str,
    run_ts: datetime,
) -> None:
    """Stage the gated inventory, then merge it into ``target`` in one transaction.

    The staging write is parallel and may be repeated; the catalog table
    changes only in the final transaction, so a failure at any step leaves
    it exactly as before.
    """
    staged_rows(inventory).write.option("truncate", "true").jdbc(url, staging, mode="overwrite", properties=dict(properties))
    run_in_transaction(spark, url, properties, [merge_statement(target, staging, run_ts)])
