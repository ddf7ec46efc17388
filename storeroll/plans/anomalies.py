"""Filesets whose size or file count is unusual for their owner or group.

Three kinds of finding, one row each:

* ``large``, ``small``: the fileset's bytes or file count lies far from the
  median of its owner's (or group's) filesets with a positive value. Values
  are compared on a log scale with the modified z-score of Iglewicz and
  Hoaglin, 0.6745 * (x - median) / MAD, flagged above 3.5. The MAD is at least
  a quarter of a decade, so where filesets are nearly alike one must differ
  about 20-fold. Every owner and group is scored, however few filesets it has.
* ``repeated``: other filesets have the same non-zero file count and byte
  total, the mark of an import that was run more than once.

``value`` is the fileset's own number of bytes or files, ``typical`` the
median of its owner or group, and ``score`` the z-score; for repeated imports
``typical`` is the same value and ``score`` the number of filesets that have
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.plans.analytics import measures
from storeroll.sources.fs import stored
from storeroll.sources.tables import load_sources

THRESHOLD = 3.5
LEAST_SPREAD = 0.25
ACCURACY = 10000
SCOPES = ("owner_id", "group_id")
METRICS = ("total_bytes", "source_file_count")


def _values(m: DataFrame) -> DataFrame:
    """One row per fileset, scope and metric with a positive value; x is its logarithm."""
    combinations = F.array(
        *(
            F.struct(
                F.lit(scope.removesuffix("_id")).alias("scope"),
                F.coalesce(F.col(scope).cast("string"), F.lit("")).alias("holder"),
                F.lit(metric).alias("metric"),
                F.col(metric).cast("double").alias("value"),
            )
            for scope in SCOPES
            for metric in METRICS
        )
    )
    rows = m.select("fileset_id", "owner_id", "group_id", F.inline(combinations)).where("value > 0")
    return rows.withColumn("x", F.log10("value"))


def outliers(m: DataFrame) -> DataFrame:
    """The large and small findings."""
    key = ["scope", "holder", "metric"]
    values = _values(m)
    centre = values.groupBy(*key).agg(F.percentile_approx("x", 0.5, ACCURACY).alias("median"))
    values = values.join(centre, key)
    deviation = F.percentile_approx(F.abs(F.col("x") - F.col("median")), 0.5, ACCURACY)
    spread = values.groupBy(*key).agg(F.greatest(deviation, F.lit(LEAST_SPREAD)).alias("spread"))
    score = F.lit(0.6745) * (F.col("x") - F.col("median")) / F.col("spread")
    return (
        values.join(spread, key)
        .withColumn("score", score)
        .where(F.abs("score") > THRESHOLD)
        .select(
            "fileset_id",
            "owner_id",
            "group_id",
            F.when(F.col("score") > 0, "large").otherwise("small").alias("finding"),
            "scope",
            "metric",
            "value",
            F.pow(F.lit(10.0), "median").alias("typical"),
            "score",
        )
    )


def repeated_imports(m: DataFrame) -> DataFrame:
    content = ["source_file_count", "total_bytes"]
    same = m.where("source_file_count > 0 AND total_bytes > 0").groupBy(*content).agg(F.count(F.lit(1)).alias("copies"))
    bytes_ = F.col("total_bytes").cast("double")
    return m.join(same.where("copies > 1"), content).select(
        "fileset_id",
        "owner_id",
        "group_id",
        F.lit("repeated").alias("finding"),
        F.lit("repository").alias("scope"),
        F.lit("total_bytes").alias("metric"),
        bytes_.alias("value"),
        bytes_.alias("typical"),
        F.col("copies").cast("double").alias("score"),
    )


def size_anomalies(m: DataFrame) -> DataFrame:
    return repeated_imports(m).unionByName(outliers(m))


def fileset_size_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filesets unusually large or small for their owner or group, and repeated imports."""
    # All findings read the same measures: compute them once.
    return size_anomalies(stored(measures(load_sources(spark, source_dir)), "fileset-measures"))
