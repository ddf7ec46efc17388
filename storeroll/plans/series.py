"""Numbered image series with missing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.plans.diagnostics import existing_members
from storeroll.sources.tables import load_sources


def numbered(names: DataFrame) -> DataFrame:
    """(fileset_id, series, number) for each row of ``names`` (fileset_id, original_name) with a number of up to 18 digits.

    ``series`` is the name in lower case with '#' for the number.
    """
    name = F.lower("original_name")
    stem = F.regexp_replace(name, r"\.[^.]*\z", "")
    run = F.regexp_extract(stem, r"([0-9]+)[^0-9]*\z", 1)
    before = F.regexp_extract(stem, r"(?s)\A(.*?)[0-9]+[^0-9]*\z", 1)
    after = F.substring(name, F.length(before) + F.length(run) + 1, F.length(name))
    return names.where(F.length(run).between(1, 18)).select(
        "fileset_id", F.concat(before, F.lit("#"), after).alias("series"), run.cast("bigint").alias("number")
    )


def missing_numbers(numbers: DataFrame) -> DataFrame:
    """(fileset_id, series, found, missing, gaps) for each series of ``numbers`` that lacks a number between its ends.

    Each number also tells its neighbours that it exists. A number that hears
    of none after it starts a gap, and one that hears of none before it ends
    one, so that even a very long series needs no sorting in one task. Only
    the gaps of a series are brought together.
    """
    told = F.array(*(F.struct((F.col("number") + step).alias("number"), F.lit(step).alias("from")) for step in (-1, 0, 1)))
    heard = lambda step: F.max(F.col("from") == step)
    series = ["fileset_id", "series"]
    known = (
        numbers.select(*series, F.inline(told))
        .groupBy(*series, "number")
        .agg(heard(0).alias("own"), heard(-1).alias("followed"), heard(1).alias("preceded"))
        .where("own")
    )
    ends = known.groupBy(*series).agg(
        F.count(F.lit(1)).alias("found"),
        F.sort_array(F.collect_list(F.when(~F.col("followed"), F.col("number") + 1))).alias("firsts"),
        F.sort_array(F.collect_list(F.when(~F.col("preceded"), F.col("number") - 1))).alias("lasts"),
    )
    # The last number starts no gap and the first one ends none.
    gap = lambda first, i: F.struct(first.alias("first_missing"), F.get("lasts", i + 1).alias("last_missing"))
    gaps = F.transform(F.slice("firsts", F.lit(1), F.size("firsts") - 1), gap)
    count = F.aggregate("gaps", F.lit(0).cast("bigint"), lambda n, x: n + x.last_missing - x.first_missing + 1)
    return ends.where(F.size("firsts") > 1).withColumn("gaps", gaps).select(*series, "found", count.alias("missing"), "gaps")


def incomplete_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Image series with missing files, a sign of incomplete imports."""
    return missing_numbers(numbered(existing_members(load_sources(spark, source_dir))))
