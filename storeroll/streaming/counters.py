"""Counters kept current while rows arrive as a stream.

Each counter is a Structured Streaming query: a file source, stateful
operators, and an idempotent changelog sink.  The query's checkpoint (source
offsets and operator state) lives in the shared folder, so a restart resumes
after the last committed micro-batch: rows are neither lost nor counted
twice.

Sink: every micro-batch writes the rows it updated to ``<sink>/batch=<id>``
(a replayed batch overwrites its own folder), and :func:`latest_values`
reads the newest value of each key across batches.  That keeps each batch's
write proportional to what changed instead of rewriting the whole result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.operators.files import zero_bytes
from storeroll.schemas import SOURCE_SCHEMAS
from storeroll.sources import fs


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and sink folders of one streaming counter."""

    checkpoint: str
    sink: str

    @classmethod
    def fresh(cls, spark: SparkSession, kind: str) -> "StreamPaths":
        root = fs.new_work_dir(spark, kind)
        return cls(checkpoint=f"{root}/checkpoint", sink=f"{root}/sink")


def read_table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of Parquet files under its declared schema.

    ``path`` is a folder that receives the table's files, or a single
    Parquet file; a single file is watched through its folder with a
    file-name filter, since a file stream always watches a folder.
    """
    # By default files far older than the newest one are skipped, such as those of a backfill.
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    if not any(ch in path for ch in "*?[") and not fs.is_dir(spark, path) and "/" in path:
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _changelog_writer(sink: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{sink}/batch={batch_id:012d}"
        )

    return write_batch


def run_until_caught_up(updates: DataFrame, paths: StreamPaths, name: str) -> None:
    """Process every row available now, commit, and stop (restartable from the checkpoint)."""
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .foreachBatch(_changelog_writer(paths.sink))
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def latest_values(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest value of each key across the changelog batches of ``sink``."""
    log = spark.read.parquet(f"{sink}/batch=*")
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("_batch"))
    return log.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# Counter definitions --------------------------------------------------------------------


def file_totals_updates(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Streaming per-fileset distinct existing files and their bytes.

    Pairs are de-duplicated in state first, so rows repeated within or
    across batches count once; each new pair is then looked up in the
    static file table (a stream-static join that Spark broadcasts or
    shuffles by size).
    """
    pairs = entries.select("fileset", "originalfile").dropDuplicates(["fileset", "originalfile"])
    stored = files.select(F.col("id").alias("originalfile"), F.col("id").alias("_file"), "size")
    return (
        pairs.join(stored, "originalfile", "left")
        .groupBy(F.col("fileset").alias("fileset_id"))
        .agg(
            F.count("_file").alias("source_file_count"),
            F.sum(F.col("size").cast("decimal(28,0)")).alias("_bytes"),
        )
        .select("fileset_id", "source_file_count", F.coalesce(F.col("_bytes").cast("decimal(38,0)"), zero_bytes()).alias("total_bytes"))
    )


def image_count_updates(images: DataFrame) -> DataFrame:
    """Streaming per-fileset distinct image ids."""
    return (
        images.where(F.col("fileset").isNotNull())
        .select("id", "fileset")
        .dropDuplicates(["fileset", "id"])
        .groupBy(F.col("fileset").alias("fileset_id"))
        .agg(F.count(F.lit(1)).alias("image_count"))
    )


def event_count_updates(events: DataFrame) -> DataFrame:
    """Streaming events per calendar date.

    Every row counts in its own date however late it arrives.  The state is
    one counter per calendar date, a few hundred per year of history, so it
    stays small without a watermark; a watermark would only make Spark drop
    late rows.
    """
    return events.groupBy(F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("events"))


def streaming_file_totals(spark: SparkSession, source_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Per-fileset file counts and bytes, kept by a stream over ``filesetentry``."""
    paths = paths or StreamPaths.fresh(spark, "stream-file-totals")
    entries = read_table_stream(spark, f"{source_dir.rstrip('/')}/filesetentry.parquet", "filesetentry")
    files = spark.read.schema(SOURCE_SCHEMAS["originalfile"]).parquet(f"{source_dir.rstrip('/')}/originalfile.parquet")
    run_until_caught_up(file_totals_updates(entries, files), paths, "file_totals")
    return latest_values(spark, paths.sink, ["fileset_id"], ["source_file_count", "total_bytes"])


def streaming_image_counts(spark: SparkSession, source_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Per-fileset image counts, kept by a stream over ``image``."""
    paths = paths or StreamPaths.fresh(spark, "stream-image-counts")
    images = read_table_stream(spark, f"{source_dir.rstrip('/')}/image.parquet", "image")
    run_until_caught_up(image_count_updates(images), paths, "image_counts")
    return latest_values(spark, paths.sink, ["fileset_id"], ["image_count"])


def streaming_event_counts(spark: SparkSession, source_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Events per day, kept by a stream over ``event_log``."""
    paths = paths or StreamPaths.fresh(spark, "stream-event-counts")
    events = read_table_stream(spark, f"{source_dir.rstrip('/')}/event_log.parquet", "event_log")
    run_until_caught_up(event_count_updates(events), paths, "event_counts")
    return latest_values(spark, paths.sink, ["day"], ["events"])
