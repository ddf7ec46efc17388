"""Location branch of the inventory: the projects and datasets of a fileset.

A fileset is located in a dataset when one of its images is linked to that
dataset and the dataset exists.  Each (fileset, dataset) pair is made
distinct *before* the dataset and project links are joined, so a fileset with many
images in one dataset meets that dataset's project links once.  Project
fields come from the project table: a dataset with no project link, or only
links to missing projects, yields one path with null project fields, which
may stand beside paths to real projects of the same dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroll.functions.nested import ordered_collect
from storeroll.operators.images import filed_images
from storeroll.schemas import LOCATIONS


def fileset_datasets(images: DataFrame, links: DataFrame, datasets: DataFrame) -> DataFrame:
    """Distinct (fileset_id, dataset_id, dataset_name) over links to existing datasets.

    The (fileset, dataset) pairs are made distinct first, with a map-side
    partial aggregation, and only then meet the dataset table: a dataset
    holding a large share of all links arrives at that join as one row per
    fileset rather than one row per link.
    """
    pairs = (
        filed_images(images)
        .join(links.select(F.col("child").alias("image_id"), F.col("parent").alias("dataset_id")), "image_id", "inner")
        .select("fileset_id", "dataset_id")
        .distinct()
    )
    names = datasets.select(F.col("id").alias("dataset_id"), F.col("name").alias("dataset_name"))
    return pairs.join(names, "dataset_id").select("fileset_id", "dataset_id", "dataset_name")


def location_rows(
    images: DataFrame, links: DataFrame, datasets: DataFrame, project_links: DataFrame, projects: DataFrame
) -> DataFrame:
    """Distinct (fileset_id, project_id, project_name, dataset_id, dataset_name) paths."""
    placed = fileset_datasets(images, links, datasets)
    owners = project_links.select(F.col("child").alias("dataset_id"), F.col("parent").alias("link_parent"))
    known = projects.select(
        F.col("id").alias("link_parent"), F.col("id").alias("project_id"), F.col("name").alias("project_name")
    )
    return (
        placed.join(owners, "dataset_id", "left")
        .join(known, "link_parent", "left")
        .select("fileset_id", "project_id", "project_name", "dataset_id", "dataset_name")
        .distinct()
    )


def location_rollup(rows: DataFrame) -> DataFrame:
    """``locations`` per fileset, ordered by project id (nulls last), then dataset id."""
    return rows.groupBy("fileset_id").agg(
        ordered_collect(
            [F.col("project_id").isNull(), F.coalesce(F.col("project_id"), F.lit(0)), F.col("dataset_id")],
            [
                ("project_id", F.col("project_id")),
                ("project_name", F.col("project_name")),
                ("dataset_id", F.col("dataset_id")),
                ("dataset_name", F.col("dataset_name")),
            ],
        )
        .cast(LOCATIONS)
        .alias("locations")
    )
