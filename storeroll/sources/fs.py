"""File-system helpers over the Hadoop FileSystem API.

They work with any store Spark can write to (local disk, HDFS, object
stores), because they go through the same Hadoop client Spark uses.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file ``path`` holding ``text``; fails if it exists."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        length = fs.getFileStatus(hpath).getLen()
        buf = bytearray(length)
        stream.readFully(0, buf)
        return bytes(buf).decode("utf-8")
    finally:
        stream.close()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs that must survive the loss of an executor (checkpoints,
    catalog versions, snapshots, stream state) live below it.  Where the
    setting is absent, the checkpoint folder set on the Spark context is used,
    else a folder in the warehouse, which all machines share too.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/storeroll-work"
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unused folder below :func:`shared_root` for one run's output."""
    return f"{shared_root(spark)}/storeroll/{kind}-{uuid.uuid4().hex}"


def stored(rows, kind: str):
    """``rows`` written once as Parquet in the shared folder and read from there.

    Later actions read only the columns they need, and the loss of an executor repeats nothing.
    """
    path = new_work_dir(rows.sparkSession, kind)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def reliable_checkpoint(df, spark: SparkSession):
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Unlike ``persist`` or a local checkpoint, the data survives the loss of
    the executors that computed it, so later actions never recompute the
    plan from changing sources.
    """
    shared_root(spark)
    return df.checkpoint(eager=True)
