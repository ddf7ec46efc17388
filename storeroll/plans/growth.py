"""When the import rate of a group changed for good."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.sources.tables import read_table


def clearest_break(counts: list[int]) -> tuple[int, float, float, float] | None:
    """(start of the later part, mean before, mean after, strength) of the split that leaves the smallest squared differences.

    ``strength`` is the share of all squared differences that the split
    explains. The earliest of equally good splits is taken, so the sums are exact.
    None for counts that are all equal.
    """
    n, total = len(counts), sum(counts)
    spread = sum(x * x for x in counts) - Fraction(total * total, n)
    if not spread:
        return None
    before = list(accumulate(counts))
    explained = [Fraction((n * before[i - 1] - i * total) ** 2, n * i * (n - i)) for i in range(1, n)]
    at = max(range(1, n), key=lambda i: (explained[i - 1], -i))
    return at, before[at - 1] / at, (total - before[at - 1]) / (n - at), float(explained[at - 1] / spread)


def growth_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month in which each group's number of imports changed most clearly, with the means before and after.

    Imports are counted by group and month first; a task then sees one number per month of a group.
    """
    times = read_table(spark, source_dir, "event_log").select(F.col("id").alias("creation_id"), F.trunc(F.to_date("time"), "month").alias("month"))
    imports = read_table(spark, source_dir, "fileset").join(times, "creation_id").groupBy("group_id", "month").agg(F.count(F.lit(1)).alias("n"))
    first, last = imports.agg(F.min("month"), F.max("month")).first()
    months = list(pd.period_range(first, last, freq="M")) if first else []

    def split(group: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(pd.PeriodIndex(group["month"], freq="M"), group["n"].tolist()))
        found = clearest_break([counts.get(month, 0) for month in months])
        rows = [] if found is None else [(group["group_id"].iloc[0], months[found[0]].start_time.date(), *found[1:])]
        return pd.DataFrame(rows, columns=["group_id", "month", "mean_before", "mean_after", "strength"])

    return imports.groupBy("group_id").applyInPandas(split, "group_id bigint, month date, mean_before double, mean_after double, strength double")
