"""storeroll: storage inventory of a scientific image repository, built on Spark.

The package rolls the relational metadata of an image repository (imports,
stored files, images, datasets, projects, users, groups and events) up to one
storage record per imported set of files, checks those records against
data-quality rules, merges them into a catalog that remembers when each was
first and last seen, and produces storage reports.  Every step is a Spark
DataFrame plan; only single-row summaries ever reach the Spark driver.

Layout:

* ``storeroll.sources``   -- typed readers and writers (Parquet, JDBC) and the
  versioned catalog store.
* ``storeroll.functions`` -- column expressions (ordered lists, JSON text,
  size units, file extensions).
* ``storeroll.operators`` -- DataFrame -> DataFrame building blocks (file,
  image and location rollups, quality rules, catalog merge, graph components).
* ``storeroll.plans``     -- end-to-end jobs and reports taking
  ``(spark, source_dir)``.
* ``storeroll.streaming`` -- Structured Streaming versions of the counters.
"""

__version__ = "0.1.0"
