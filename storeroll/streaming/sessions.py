"""Bursts of imports per owner, kept current while events arrive as a stream.

The state of an owner is the list of their sessions. Each micro-batch merges
its imports into that list, so a late event can extend a session or join two,
and neither the order of arrival nor the batches matter. No watermark drops
late events; the state has one entry per session, not per import.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from storeroll.sources.tables import read_table
from storeroll.streaming.counters import StreamPaths, latest_values, read_table_stream, run_until_caught_up

LISTS = "started array<bigint>, ended array<bigint>, filesets array<bigint>"
#: Microseconds since 1970 of a time without zone, and back; no zone rule can shift them.
_TO_MICROS = "CAST(CAST(CAST(time - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
_FROM_MICROS = "TIMESTAMP_NTZ'1970-01-01 00:00:00' + {0} * INTERVAL '0.000001' SECOND"


def merge_sessions(started: np.ndarray, ended: np.ndarray, filesets: np.ndarray, gap: int) -> tuple[np.ndarray, ...]:
    """The sessions that remain when those at most ``gap`` apart are joined, in order of time."""
    order = np.argsort(started, kind="stable")
    started, ended, filesets = started[order], ended[order], filesets[order]
    first = np.flatnonzero(np.r_[True, started[1:] > np.maximum.accumulate(ended)[:-1] + gap])
    return started[first], np.maximum.reduceat(ended, first), np.add.reduceat(filesets, first)


def session_updates(events: DataFrame, filesets: DataFrame, gap: timedelta) -> DataFrame:
    """Streaming (owner_id, started, ended, filesets): all sessions of each owner with new imports, as lists."""
    imports = events.select(F.col("id").alias("creation_id"), F.expr(_TO_MICROS).alias("at")).join(
        filesets.select("owner_id", "creation_id"), "creation_id"
    )
    limit = gap // timedelta(microseconds=1)

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        lists = tuple(np.array(x, np.int64) for x in state.get) if state.exists else (np.zeros(0, np.int64),) * 3
        for batch in batches:
            at = batch["at"].to_numpy()
            if len(at):
                new = (at, at, np.ones_like(at))
                lists = merge_sessions(*(np.concatenate(x) for x in zip(lists, new, strict=True)), limit)
        values = [x.tolist() for x in lists]
        state.update(tuple(values))
        owner = pd.Series([None if pd.isna(key[0]) else key[0]], dtype="Int64")
        yield pd.DataFrame({"owner_id": owner, **{name: [x] for name, x in zip(("started", "ended", "filesets"), values, strict=True)}})

    return imports.select("owner_id", "at").groupBy("owner_id").applyInPandasWithState(
        update, f"owner_id bigint, {LISTS}", LISTS, "update", GroupStateTimeout.NoTimeout
    )


def import_sessions(
    spark: SparkSession, source_dir: str, paths: StreamPaths | None = None, gap: timedelta = timedelta(hours=8)
) -> DataFrame:
    """Sessions of each owner's imports: one lasts as long as each import follows the one before within ``gap``."""
    paths = paths or StreamPaths.fresh(spark, "stream-import-sessions")
    events = read_table_stream(spark, f"{source_dir.rstrip('/')}/event_log.parquet", "event_log")
    run_until_caught_up(session_updates(events, read_table(spark, source_dir, "fileset"), gap), paths, "import_sessions")
    lists = latest_values(spark, paths.sink, ["owner_id"], ["started", "ended", "filesets"])
    rows = lists.select("owner_id", F.inline(F.arrays_zip("started", "ended", "filesets")))
    time = lambda name: F.expr(_FROM_MICROS.format(name)).alias(f"{name}_at")
    return rows.select("owner_id", time("started"), time("ended"), "filesets")
