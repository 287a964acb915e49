"""Reading the job's input tables with declared schemas.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of files,
possibly partitioned). Every read checks the stored columns against the
columns the job needs and then applies the declared schema, so a source that
lost a column fails before any work starts instead of yielding silent nulls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.schemas import INPUT_SCHEMAS, REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """A source lacks columns that a job step requires."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_columns(available: Iterable[str], required: Iterable[str], context: str) -> None:
    """Fail when any of ``required`` is not among ``available``."""
    have = set(available)
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(f"{context}: missing required columns {missing}")


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> DataFrame:
    """Fail when ``df`` lacks any of ``columns``; extra columns pass through."""
    check_columns(df.columns, columns, context)
    return df


# Stored column names already checked, per session and path: reading a footer
# schema is a Spark job, so each table is inspected once per session.
_CHECKED: dict[tuple[int, str], tuple[str, ...]] = {}


def stored_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    key = (id(spark), path)
    if key not in _CHECKED:
        _CHECKED[key] = tuple(spark.read.parquet(path).schema.fieldNames())
    return _CHECKED[key]


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one input table with its declared schema after checking its columns."""
    path = table_path(root, name)
    declared = schema or INPUT_SCHEMAS[name]
    check_columns(stored_columns(spark, path), REQUIRED_COLUMNS.get(name, ()), f"table {name!r} at {path}")
    # Optional columns absent from storage read as typed nulls.
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazily opened input tables of one data folder.

    Each table is read at most once per instance, so a job that uses a table
    in several branches shares one scan node (and one exchange where the
    branches shuffle it the same way).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return self[name]


class FrameSet:
    """Input tables given as DataFrames, e.g. loaded from a warehouse or built in memory.

    Each frame is checked for the columns its table requires and aligned to
    the declared schema (missing optional columns become typed nulls).
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self._frames = {}
        for name, df in frames.items():
            check_columns(df.columns, REQUIRED_COLUMNS.get(name, ()), f"table {name!r}")
            declared = INPUT_SCHEMAS.get(name)
            if declared is not None:
                df = df.select(
                    *[
                        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in declared.fields
                    ]
                )
            self._frames[name] = df

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]
