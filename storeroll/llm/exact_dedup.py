"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per digest, anti-joined with the index by sort-merge (the
index side is read in its buckets, without a shuffle), and what is new is
appended. Large groups of copies are combined before they are shuffled, and
the index only ever holds one row per distinct text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.sources.fs import new_work_dir, stored

BUCKETS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """Digests of all texts seen so far, and the document that stays for each.

    ``path`` is a folder every machine can reach. An index that an earlier
    session left there is continued; it must have been made with the same
    number of ``buckets``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self._spark = spark
        self._table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self._spark.table(self._table)

    def add(self, firsts: DataFrame) -> None:
        """Append those of ``firsts`` (digest, keep_id; one row per digest) that are not indexed yet."""
        fresh = firsts.join(self.rows().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        fresh.write.insertInto(self._table)
        self._spark.catalog.refreshTable(self._table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical after :func:`normalised`; null
    counts as empty. Of equal texts the row with the smallest doc_id stays,
    unless the index already holds the text: then the document named there
    stays, and a batch that is run again gives the same answer. ``group_size``
    counts the equal rows of this batch.

    Rows that repeat the doc_id that stays are kept too, since they name the
    same document. Rows without doc_id stay only when no equal text has one.
    An empty batch leaves the index as it is.
    """
    digest = F.unhex(F.sha2(normalised(F.col("text")), 256))
    batch = stored(docs.select("doc_id", digest.alias("digest")), "digests")
    groups = batch.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.add(groups)
    stays = groups.drop("keep_id").join(index.rows(), "digest")
    stays = stored(stays, "kept-digests")  # a join of two tables can split a large group of copies, one with a grouping can't
    return batch.join(stays, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are exact copies, judged in one batch against a new index."""
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return deduplicate(spark.read.parquet(f"{sf_dir}/documents.parquet"), index)


def without_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text occurs in one with a smaller doc_id; all columns stay.

    Rows without doc_id can't be named, so they stay.
    """
    copies = deduplicate(docs, DigestIndex(spark, new_work_dir(spark, "digest-index"))).where("NOT kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
