"""Command line: one catalog run over a folder of source tables.

    python -m storeroll.cli --source DIR --catalog DIR [--report DIR] [--write] [--run-ts TS]

Without ``--write`` the run is a dry run: it extracts and gates the
inventory, counts the stored catalog and saves the report, but writes no
catalog version.  With ``--write`` the gated inventory is merged into the
catalog kept at ``--catalog`` and published as a new version.  The stored
catalog is the newest published version there or, before the first run,
the exported ``fileset_catalog`` table of the source folder.  The exit code
is 1 when the quality gate fails.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from storeroll.plans.catalog import stored_catalog, run_sync
from storeroll.sources.catalog_store import CatalogStore
from storeroll.sources.tables import load_sources


def parse_args(argv=None):
    parser = argparse.ArgumentParser(prog="storeroll", description=__doc__.split("\n\n")[0])
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet for each source table")
    parser.add_argument("--catalog", required=True, help="root folder of the versioned catalog")
    parser.add_argument("--report", help="folder to save the per-fileset report in")
    parser.add_argument("--write", action="store_true", help="merge and publish the catalog (default: dry run)")
    parser.add_argument("--run-ts", help="run time, ISO format, UTC; default: now")
    return parser.parse_args(argv)


def main(argv=None) -> int:
    args = parse_args(argv)
    run_ts = (
        datetime.fromisoformat(args.run_ts)
        if args.run_ts
        else datetime.now(timezone.utc).replace(tzinfo=None)
    )
    spark = SparkSession.builder.appName("storeroll").getOrCreate()
    store = CatalogStore(spark, args.catalog)
    src = load_sources(spark, args.source)
    stored = stored_catalog(spark, args.source, store)
    result = run_sync(spark, src, stored, run_ts, store=store, write=args.write, report_dir=args.report)
    summary = {
        "mode": "write" if args.write else "dry_run",
        "filesets": result.filesets,
        "total_bytes": result.total_bytes,
        "existing_filesets": result.existing_filesets,
        "first_violation": result.first_violation,
        "active_filesets": result.active_filesets,
        "version": result.version,
    }
    print(json.dumps(summary))
    return 1 if result.first_violation is not None else 0


if __name__ == "__main__":
    sys.exit(main())
