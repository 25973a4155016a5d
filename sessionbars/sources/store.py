"""The Parquet bar store: fixed-schema tables under one root directory.

    <root>/instruments        register of contracts (small, append-only)
    <root>/minute_bars        one-minute bars, split by trading month
    <root>/bars_30m           30-minute bars, split by trading month
    <root>/import_runs        audit log, append-only
    <root>/misfiled_bars      index of bars stored under another month than their instant's

Imports also keep what they need to be undone or reordered (see `sessionbars.plans.import_job`):

    <root>/deliveries         every bar that a successful load delivered
    <root>/original_bars      the rows that a key had before its first delivery
    <root>/applied_loads, withdrawn_loads, count_corrections, rejected_records

Bars are split by trading month (an instrument-day is only ~1,400 rows, so
daily partitions would make tiny files) and sorted by instrument and instant within
files. Writes replace touched months with Spark's dynamic partition overwrite, so a
merge rewrites only what it changed. Plain Parquet has no transactions: jobs stage
their results first and note them in a journal, so that the next job finishes what
a stopped one began.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sessionbars import schemas
from sessionbars.functions import calendar as cal

MONTH = "trading_month"


def month_of(trading_date: str = "trading_date_ct_int") -> Column:
    """The trading month YYYYMM of a trading date YYYYMMDD."""
    return (F.col(trading_date) / 100).cast("int")


def derived_month() -> Column:
    """The trading month to which a bar's instant belongs, whatever date it is stored under."""
    return (cal.trading_date_int("ts_start_utc") / 100).cast("int")


#: The tables split by month: the month of a row and the time that orders the rows of a file.
MONTHLY = {
    "minute_bars": (month_of, "ts_start_utc"),
    "bars_30m": (month_of, "bucket_start_utc"),
    "misfiled_bars": (lambda: F.col("stored_month"), "ts_start_utc"),
    "deliveries": (month_of, "ts_start_utc"),
    "original_bars": (derived_month, "ts_start_utc"),
    "bar_versions": (month_of, "ts_start_utc"),
    "present_minutes": (month_of, "trading_date_ct_int"),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`).

    Only a local-mode session without one gets a fresh folder of its own; on a
    cluster the setting is required, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running store jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame that several later jobs read, as Parquet in the checkpoint folder.

    Written once and read back with its schema, so the plan that built it runs one
    time (an RDD checkpoint would run it twice without a cache) and later readers
    prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, "frame")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the checkpoint root, named uniquely for this run."""
    return os.path.join(checkpoint_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def fingerprint(df: DataFrame) -> str:
    """Row count and order-free hash of the rows."""
    return "{}-{}".format(*df.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64(*df.columns)), F.lit(0))).first())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Spark can reach."""
    return _exists(spark, path)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is one file rather than a folder, on any file system Spark can reach."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile()


def input_bytes(df: DataFrame) -> int:
    """Size of the files that a frame is read from; nothing is run for it."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI.create(f)) for f in df.inputFiles()]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


def misfiled(bars: DataFrame) -> DataFrame:
    """The bars stored under another trading month than that of their instant."""
    return bars.select("instrument_id", "ts_start_utc", month_of().alias("stored_month"), derived_month().alias("derived_month")).where(
        F.col("stored_month") != F.col("derived_month")).distinct()


class BarStore:
    """Read and write the store's tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def read(self, name: str, months: Column | None = None) -> DataFrame:
        """A stored table with its fixed schema; a table not yet written reads as empty.

        `months` is a condition on `trading_month`; Spark then lists and reads only those partitions.
        """
        schema = schemas.SCHEMAS[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        stored = StructType([*schema.fields, StructField(MONTH, IntegerType())]) if name in MONTHLY else schema
        df = self.spark.read.schema(stored).parquet(self.path(name))
        if months is not None:
            df = df.where(months)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def read_dates(self, name: str, td_min: int, td_max: int) -> DataFrame:
        """Rows of a partitioned table whose stored trading date lies in [td_min, td_max]."""
        months = F.col(MONTH).between(td_min // 100, td_max // 100)
        return self.read(name, months).where(F.col("trading_date_ct_int").between(td_min, td_max))

    def _prepare(self, name: str, df: DataFrame) -> DataFrame:
        df = df.select(*[f.name for f in schemas.SCHEMAS[name].fields])
        if name in MONTHLY:
            month, time = MONTHLY[name]
            df = (df.withColumn(MONTH, month()).repartition(MONTH, "instrument_id")
                  .sortWithinPartitions("instrument_id", time))
        return df

    def replace_months(self, name: str, df: DataFrame, months: DataFrame) -> None:
        """Make `df` all that the trading months in `months` hold.

        Spark overwrites the months that `df` has rows of; each other one that is stored is
        overwritten by an empty file. There is a month for every calendar month of history at most.
        The index of misfiled bars follows each change of the one-minute bars.
        """
        prepared = self._prepare(name, df)
        (prepared.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH)
         .parquet(self.path(name)))
        filled = prepared.select(MONTH).distinct()
        for row in months.select(MONTH).distinct().join(filled, MONTH, "left_anti").collect():
            emptied = os.path.join(self.path(name), f"{MONTH}={row[0]}")
            if _exists(self.spark, emptied):
                prepared.drop(MONTH).limit(0).coalesce(1).write.mode("overwrite").parquet(emptied)
        if name == "minute_bars":
            self.replace_months("misfiled_bars", misfiled(df), months)

    def overwrite(self, name: str, df: DataFrame) -> None:
        w = self._prepare(name, df).write.mode("overwrite")
        if name in MONTHLY:
            w = w.partitionBy(MONTH)
        w.parquet(self.path(name))
        if name == "minute_bars":
            self.overwrite("misfiled_bars", misfiled(self.read("minute_bars")))

    def append(self, name: str, df: DataFrame) -> None:
        self._prepare(name, df).write.mode("append").parquet(self.path(name))

    def put_batch(self, name: str, batch: str, df: DataFrame) -> None:
        """Add the rows of one job to a log table. Doing it again with the same batch name replaces them by themselves."""
        w = self._prepare(name, df).write.mode("overwrite")
        if name in MONTHLY:
            w = w.partitionBy(MONTH)
        w.parquet(os.path.join(self.path(name), f"batch={batch}"))

    def initialise(self, instruments: DataFrame, minute_bars: DataFrame, import_runs: DataFrame,
                   bars_30m: DataFrame) -> None:
        """Create all four tables from existing data (for a new store)."""
        self.overwrite("instruments", instruments)
        self.overwrite("minute_bars", minute_bars)
        self.overwrite("import_runs", import_runs)
        self.overwrite("bars_30m", bars_30m)
