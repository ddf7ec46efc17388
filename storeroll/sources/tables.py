"""Typed reads of the eleven source tables.

Each table is read with the column types declared in ``storeroll.schemas``.
Only the declared columns are selected, so Parquet scans prune every other
column, and filters written later in a plan are pushed into the scan by
Catalyst.  A declared column that is missing, or stored with a type that
does not fit the declared one, raises :class:`SchemaMismatchError` before any
job runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeroll.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatchError(ValueError):
    """A source table lacks a declared column or stores it under another type."""


def _fits(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.LongType) and isinstance(stored, _INTEGRAL):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (stored.precision - stored.scale) <= (declared.precision - declared.scale) and (
            stored.scale <= declared.scale
        )
    if isinstance(declared, T.DecimalType) and isinstance(stored, _INTEGRAL):
        return declared.precision - declared.scale >= 19
    return False


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns of ``df`` under their declared types.

    Raises :class:`SchemaMismatchError` when a column is missing or stored
    under a type that cannot hold every declared value without loss.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    columns = []
    for field in schema.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
            continue
        if not _fits(found.dataType, field.dataType):
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
            continue
        col = F.col(f"`{found.name}`")
        if found.dataType != field.dataType:
            col = col.cast(field.dataType)
        columns.append(col.alias(field.name))
    if problems:
        raise SchemaMismatchError(f"table {table}: " + "; ".join(problems))
    return df.select(*columns)


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read one Parquet table and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, table)


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read source table ``table`` from ``source_dir/<table>.parquet``."""
    return read_parquet_table(spark, f"{source_dir.rstrip('/')}/{table}.parquet", SOURCE_SCHEMAS[table], table)


class SourceTables(Mapping[str, DataFrame]):
    """The eleven source tables as typed DataFrames, by table name.

    Tables are read lazily and once: the first access to a name builds its
    DataFrame, later accesses reuse it, so every plan built from one
    ``SourceTables`` shares the same scans.
    """

    def __init__(self, loader, names=SOURCE_TABLES):
        self._loader = loader
        self._names = tuple(names)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> "SourceTables":
        """Wrap DataFrames that are already loaded, conforming each to its schema."""
        conformed = {name: conform(df, SOURCE_SCHEMAS[name], name) for name, df in frames.items()}
        return cls(conformed.__getitem__, names=tuple(conformed))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc


def load_sources(spark: SparkSession, source_dir: str) -> SourceTables:
    """The eleven source tables stored as ``<source_dir>/<table>.parquet``."""
    return SourceTables(lambda name: read_table(spark, source_dir, name))
