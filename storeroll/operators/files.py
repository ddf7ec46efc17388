"""File branch of the inventory: member files, their totals and their list.

A fileset's member files are the distinct (fileset, originalfile) pairs of
``filesetentry`` whose file exists in ``originalfile``.  Repeated entries of
one pair, with the same or another client path, count once; the smallest
non-null client path (binary order, so 'B' sorts before 'a') stands for the
pair.  A file listed by two filesets counts in both, so totals are
attributed bytes rather than bytes on disk.

Plan shape: entries are first reduced to one row per (fileset, file) pair,
with a map-side partial aggregation that drops repeats before anything is
shuffled; hashing on the pair spreads even the largest import over every
task.  Only then is the file table joined on the file id, so the name and
size are looked up once per pair and never aggregated; if one file were
listed by a large share of the filesets, adaptive execution splits that
join partition.  The per-fileset totals then shuffle once on the fileset id
after another partial aggregation, which keeps the largest import down to
one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroll.functions.nested import ordered_collect, records_json
from storeroll.operators.running import with_running_sums
from storeroll.schemas import SOURCE_FILES

RUN_BITS = 12


def zero_bytes():
    """A decimal(38,0) zero, the byte total of a fileset without sized files."""
    return F.lit(0).cast("decimal(38,0)")


def linked_entries(entries: DataFrame) -> DataFrame:
    """Entries that name a file: (fileset_id, originalfile_id, clientpath)."""
    return entries.where(F.col("originalfile").isNotNull()).select(
        F.col("fileset").alias("fileset_id"),
        F.col("originalfile").alias("originalfile_id"),
        "clientpath",
    )


def file_members(entries: DataFrame, files: DataFrame) -> DataFrame:
    """One row per distinct (fileset, existing file) pair.

    Columns: fileset_id, originalfile_id, client_path, original_name,
    size_bytes.  The fileset itself need not exist.
    """
    stored = files.select(
        F.col("id").alias("originalfile_id"), F.col("name").alias("original_name"), F.col("size").alias("size_bytes")
    )
    pairs = linked_entries(entries).groupBy("fileset_id", "originalfile_id").agg(F.min("clientpath").alias("client_path"))
    return pairs.join(stored, "originalfile_id", "inner").select(
        "fileset_id", "originalfile_id", "client_path", "original_name", "size_bytes"
    )


def summed_bytes(col) -> F.Column:
    """Sum of byte sizes without overflow: decimal(38,0), 0 when all are null."""
    return F.coalesce(F.sum(col.cast("decimal(28,0)")).cast("decimal(38,0)"), zero_bytes())


def file_totals(members: DataFrame) -> DataFrame:
    """source_file_count and total_bytes per fileset (a null size adds no bytes)."""
    return members.groupBy("fileset_id").agg(
        F.count(F.lit(1)).alias("source_file_count"),
        summed_bytes(F.col("size_bytes")).alias("total_bytes"),
    )


def _file_runs(members: DataFrame) -> DataFrame:
    """(fileset_id, run, n, bytes, files): the files of each fileset in runs of neighbouring ids."""
    return members.groupBy("fileset_id", F.shiftright("originalfile_id", RUN_BITS).alias("run")).agg(
        F.count(F.lit(1)).alias("n"),
        summed_bytes(F.col("size_bytes")).alias("bytes"),
        ordered_collect(
            [F.col("originalfile_id")],
            [("name", F.col("original_name")), ("client_path", F.col("client_path"))],
        )
        .cast(SOURCE_FILES)
        .alias("files"),
    )


def file_rollup(members: DataFrame) -> DataFrame:
    """file_totals plus the ``source_files`` list {name, client_path} in file-id order.

    Files are first listed in runs of neighbouring ids. A run holds at most
    2^RUN_BITS files, and Spark keeps its finished list in one compact block.
    So collecting a very large import takes far less memory than collecting its files one by one.
    """
    return _file_runs(members).groupBy("fileset_id").agg(
        F.sum("n").alias("source_file_count"),
        F.sum("bytes").alias("total_bytes"),
        F.flatten(ordered_collect([F.col("run")], [("files", F.col("files"))])["files"]).alias("source_files"),
    )


def file_texts(members: DataFrame) -> DataFrame:
    """:func:`file_rollup` with ``source_files`` as JSON text.

    Each run is turned into text by itself, since writing a very long list as one takes many times its memory.
    """
    # Records end in braces, so only the brackets of the list are trimmed.
    text = F.btrim(records_json(F.col("files")), F.lit("[]"))
    runs = _file_runs(members).select("fileset_id", "run", "n", "bytes", text.alias("text"))
    texts = ordered_collect([F.col("run")], [("text", F.col("text"))])["text"]
    return runs.groupBy("fileset_id").agg(
        F.sum("n").alias("source_file_count"),
        F.sum("bytes").alias("total_bytes"),
        F.concat(F.lit("["), F.concat_ws(",", texts), F.lit("]")).alias("source_files"),
    )


def _file_hashes(position: Column, name: Column, client_path: Column) -> list[Column]:
    """Two hashes of a file and its place in the list, to be summed. Nulls leave no trace in a hash, so they are told apart first."""
    file = [position.cast("bigint"), name.isNull(), name, client_path.isNull(), client_path]
    return [F.xxhash64(F.lit(seed), *file).cast("decimal(28,0)") for seed in ("first", "second")]


def _digest(count: Column, first: Column, second: Column) -> Column:
    sums = [F.coalesce(c, F.lit(0)).cast("decimal(38,0)") for c in (first, second)]
    return F.struct(F.coalesce(count, F.lit(0)).cast("bigint").alias("files"), sums[0].alias("first"), sums[1].alias("second"))


def empty_digest() -> Column:
    """The digest of a list without files."""
    return _digest(F.lit(0), F.lit(0), F.lit(0))


def list_digest(source_files: Column) -> Column:
    """A small value that is equal for equal ``source_files`` lists only; null for null."""

    def summed(which: int) -> Column:
        add = lambda total, file: (total + file).cast("decimal(38,0)")
        hashes = F.transform(source_files, lambda f, i: _file_hashes(i + 1, f["name"], f["client_path"])[which])
        return F.aggregate(hashes, zero_bytes(), add)

    return F.when(source_files.isNotNull(), _digest(F.size(source_files), summed(0), summed(1)))


def file_digests(members: DataFrame) -> DataFrame:
    """:func:`file_rollup` with the :func:`list_digest` of ``source_files`` for the list, which is never built."""
    placed = with_running_sums(members, "fileset_id", ["originalfile_id"])
    first, second = _file_hashes(F.col("position"), F.col("original_name"), F.col("client_path"))
    return placed.groupBy("fileset_id").agg(
        F.count(F.lit(1)).alias("source_file_count"),
        summed_bytes(F.col("size_bytes")).alias("total_bytes"),
        _digest(F.count(F.lit(1)), F.sum(first), F.sum(second)).alias("source_files"),
    )


#: Forms of ``source_files``: how to make the rollup, and the value of a fileset without files.
FORMS = {
    "list": (file_rollup, lambda: F.array().cast(SOURCE_FILES)),
    "text": (file_texts, lambda: F.lit("[]")),
    "digest": (file_digests, empty_digest),
}
