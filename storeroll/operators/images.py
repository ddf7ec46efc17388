"""Image branch of the inventory: image counts and uncontained images.

An image is *contained* when any ``datasetimagelink`` row names it as child,
whatever the parent: a link to a missing dataset still contains the image
(it just adds no location).  The link children are de-duplicated by a
partial aggregation before they are shuffled, and the image side is joined
to them on the image id with a marker column, so an image with several or
repeated links counts once and a null in the link table can never empty the
result (the trap of ``NOT IN``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filed_images(images: DataFrame) -> DataFrame:
    """Images made from a fileset: (image_id, fileset_id)."""
    return images.where(F.col("fileset").isNotNull()).select(
        F.col("id").alias("image_id"), F.col("fileset").alias("fileset_id")
    )


def linked_image_ids(links: DataFrame) -> DataFrame:
    """Distinct image ids that some link names as child, with a ``contained`` marker."""
    return (
        links.select(F.col("child").alias("image_id"))
        .where(F.col("image_id").isNotNull())
        .groupBy("image_id")
        .agg(F.lit(True).alias("contained"))
    )


def marked_images(images: DataFrame, links: DataFrame) -> DataFrame:
    """Every image row with ``contained`` true, or null when no link names it."""
    return images.select(F.col("id").alias("image_id"), F.col("fileset").alias("fileset_id")).join(
        linked_image_ids(links), "image_id", "left"
    )


def uncontained_images(images: DataFrame, links: DataFrame) -> DataFrame:
    """Images no link names as child: (image_id, fileset_id as stored)."""
    return (
        images.select(F.col("id").alias("image_id"), F.col("fileset").alias("fileset_id"))
        .join(links.select(F.col("child").alias("image_id")), "image_id", "left_anti")
    )


def image_counts(images: DataFrame, links: DataFrame) -> DataFrame:
    """image_count and uncontained_image_count per non-null fileset value."""
    return (
        filed_images(images)
        .join(linked_image_ids(links), "image_id", "left")
        .groupBy("fileset_id")
        .agg(
            F.count(F.lit(1)).alias("image_count"),
            F.count_if(F.col("contained").isNull()).alias("uncontained_image_count"),
        )
    )
