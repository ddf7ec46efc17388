"""Imports that mostly repeat another one.

The content of a fileset is its set of (name, size) pairs. Two contents overlap
when more than half of all pairs found in either are in both. Such contents
share one of the rarer half of their pairs, whichever of them is looked at. So
only that half is matched, which keeps names that every import has out of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroll.operators.running import with_running_sums
from storeroll.sources import fs


def contents(members: DataFrame) -> DataFrame:
    """(fileset_id, item, holders): each fileset's pairs of name and size as numbers, and how many filesets hold each.

    An item is the smallest id of the files with its name and size. Files without name or size are left out.
    """
    pair = ["original_name", "size_bytes"]
    held = members.dropna(subset=pair).groupBy("fileset_id", *pair).agg(F.min("originalfile_id").alias("item"))
    items = held.groupBy(*pair).agg(F.min("item").alias("item"), F.count(F.lit(1)).alias("holders"))
    return held.drop("item").join(items, pair).select("fileset_id", "item", "holders")


def overlapping_filesets(members: DataFrame) -> DataFrame:
    """(fileset_id, other_fileset_id, common, only_first, only_other) for each two filesets with overlapping, different contents.

    ``members`` are rows of :func:`storeroll.operators.files.file_members`.
    Filesets with equal contents are compared once, through the smallest id among them.
    """
    held = fs.stored(contents(members), "contents")
    hashes = [F.sum(F.xxhash64("item", F.lit(i)).cast("decimal(28,0)")).alias(f"hash{i}") for i in (1, 2)]
    known = held.groupBy("fileset_id").agg(F.count(F.lit(1)).alias("n"), *hashes)
    same = ["n", "hash1", "hash2"]
    first = known.groupBy(*same).agg(F.min("fileset_id").alias("first"))
    copies = fs.stored(known.join(first, same).select("fileset_id", "first", "n"), "equal-contents")

    distinct = copies.where("fileset_id = first").select("fileset_id", "n")
    held = fs.stored(held.join(distinct, "fileset_id"), "distinct-contents")
    rare = with_running_sums(held, "fileset_id", ["holders", "item"]).where("2 * (position - 1) < n").select("fileset_id", "item", "n")
    a, b = (rare.toDF(f"{side}", "item", f"n_{side}") for side in "ab")
    sized = "a < b AND 2 * n_a > n_b AND 2 * n_b > n_a"
    pairs = fs.stored(a.join(b, "item").where(sized).select("a", "b", "n_a", "n_b").distinct(), "similar-contents")
    items = held.select("fileset_id", "item")
    common = (
        pairs.join(items.toDF("a", "item"), "a")
        .join(items.toDF("b", "item"), ["b", "item"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.count(F.lit(1)).alias("common"))
        .where("3 * common > n_a + n_b")
    )
    one, other = (copies.select(F.col("fileset_id").alias(f"id_{side}"), F.col("first").alias(side)) for side in "ab")
    found = common.join(one, "a").join(other, "b")
    turned = F.col("id_a") > F.col("id_b")
    only = lambda side, opposite: F.when(turned, F.col(f"n_{opposite}")).otherwise(F.col(f"n_{side}")) - F.col("common")
    return found.select(
        F.least("id_a", "id_b").alias("fileset_id"),
        F.greatest("id_a", "id_b").alias("other_fileset_id"),
        "common",
        only("a", "b").alias("only_first"),
        only("b", "a").alias("only_other"),
    )
