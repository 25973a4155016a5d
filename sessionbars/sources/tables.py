"""Reading the stored tables of a bar store directory.

Each table is one Parquet dataset `<base>/<name>.parquet` (a file or a directory of
files, possibly partitioned). Reads use explicit column lists so Catalyst prunes the
scan to what a job needs and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sessionbars import schemas
from sessionbars.sources.store import path_exists

TABLES = ("instruments", "import_runs", "minute_bars", "bar_loads", "load_rows", "load_manifests", "time_windows")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; a table not yet written reads as empty, a missing folder is an error.

    Spark's own file system says what exists, so a path means the same here as in the read.
    """
    path = table_path(base_dir, name)
    schema = schemas.SCHEMAS[name]
    if not path_exists(spark, path):
        if not path_exists(spark, base_dir):
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "minute_bars")


def instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "instruments")


def import_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "import_runs")


def bar_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bar_loads")


def load_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_rows")


def load_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_manifests")


def time_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "time_windows")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the session's parallelism.

    A table stored as one small file (one row group) is read by one task, and the
    per-record parsing that follows would then use one core. Large tables already
    split into many partitions and are returned unchanged, without a shuffle.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df
