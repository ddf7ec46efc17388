"""The relational catalog merge statement and staged rows (no database needed)."""

from __future__ import annotations

from datetime import datetime

from storeroll.plans.inventory import build_inventory
from storeroll.schemas import PAYLOAD_COLUMNS
from storeroll.sources.jdbc import SPLIT_COLUMNS, merge_statement, staged_rows
from storeroll.schemas import SOURCE_TABLES
from tests.fixtures import golden_sources


def test_merge_statement_keeps_catalog_rules():
    sql = merge_statement("catalog", "catalog_stage", datetime(2027, 1, 1))
    assert sql.startswith("INSERT INTO catalog (fileset_id, owner_id")
    assert "FROM catalog_stage ON CONFLICT (fileset_id) DO UPDATE SET" in sql
    assert "TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00', NULL" in sql
    for column in PAYLOAD_COLUMNS:
        assert f"{column} = EXCLUDED.{column}" in sql
    assert "last_seen_at = TIMESTAMP '2027-01-01 00:00:00'" in sql and "deleted_at = NULL" in sql
    assert "first_seen_at = " not in sql
    assert "source_files::jsonb" in sql and "locations::jsonb" in sql


def test_every_source_table_has_a_split_column():
    assert set(SPLIT_COLUMNS) == set(SOURCE_TABLES)


def test_staged_rows_are_json_text(spark):
    staged = staged_rows(build_inventory(golden_sources(spark)))
    types = dict(staged.dtypes)
    assert types["source_files"] == "string" and types["locations"] == "string"
    row = staged.where("fileset_id = 2").first()
    assert row["source_files"] == '[{"name":"é.tif","client_path":null}]'
