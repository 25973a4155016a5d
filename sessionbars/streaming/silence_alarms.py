"""Alarms for instruments that fall silent, raised and withdrawn while one-minute bars stream in.

The stream's clock is the latest minute that any instrument has a bar of. An instrument is silent while expected
minutes pass on that clock without a bar of it, and an alarm is due after SILENT_MINUTES of them in a row. Bars may be
late by any time, so no watermark may drop them: a late bar inside a silence withdraws its alarm, and each part that
is still long enough gets one of its own.

Three tables under one folder, each with a folder per step of the stream, hold all there is to know:

    instants   the instants that a step brought, per instrument and trading day
    clock      the clock after the step
    log        the alarms that the step raised or withdrew

Which alarms stand follows from instants and clock alone. A step logs the difference between before and after, so a
step that is repeated after a stop writes the same again, in place of what it wrote before.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars import schemas
from sessionbars.functions import calendar as cal
from sessionbars.operators.bars import DAY_KEY
from sessionbars.operators.calendar import day_instants, missing_runs
from sessionbars.sources.store import MONTH, month_of, path_exists
from sessionbars.streaming.bar_streams import parquet_stream

SILENT_MINUTES = 30

TABLES = {
    "instants": f"instrument_id bigint, trading_date_ct_int int, listed boolean, present array<bigint>, {MONTH} int, step bigint",
    "clock": "clock_utc bigint, last_day int, step bigint",
    "log": "instrument_id bigint, trading_date_ct_int int, silent_from_utc bigint, n_minutes bigint, event string, clock_utc bigint, step bigint",
}


def _alarms(rows: Column, clock: int | None) -> Column:
    """The silences of a day that are long enough, given its (listed, present) rows and the clock."""
    present = F.array_sort(F.array_distinct(F.flatten(F.transform(rows, lambda r: r["present"]))))
    long = F.filter(missing_runs(present, F.lit(clock).cast("bigint")), lambda run: run["n"] >= SILENT_MINUTES)
    return F.when(F.exists(rows, lambda r: r["listed"]) & F.lit(clock is not None), long).otherwise(F.filter(long, lambda _: F.lit(False)))


class SilenceAlarms:
    """Follows one stream of bars. `out_dir` keeps its state and its log over any number of runs."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    def read(self, name: str) -> DataFrame:
        """One of the tables, over all steps so far."""
        path = os.path.join(self.out_dir, name)
        return self.spark.read.schema(TABLES[name]).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], TABLES[name])

    def _put(self, name: str, step: int, df: DataFrame) -> None:
        writer = df.write.mode("overwrite")
        (writer.partitionBy(MONTH) if name == "instants" else writer).parquet(os.path.join(self.out_dir, name, f"step={step}"))

    def _clock(self, before: int) -> tuple[int | None, int | None]:
        """The clock and the latest trading day that has bars, before a step."""
        return tuple(self.read("clock").where(F.col("step") < before).agg(F.max("clock_utc"), F.max("last_day")).first())

    def _log_changes(self, step: int, old: int | None, new: int) -> None:
        """Log the alarms that a step changed: on days with new instants, and on those that the clock has moved through."""
        instants = self.read("instants").where(F.col("step") <= step)
        # A month is read if it has new rows or the clock moved in it; there are as many as the calendar has.
        touched = [r[0] for r in instants.where(F.col("step") == step).select(MONTH).distinct().collect()]
        passed = F.lit(False) if old is None else F.col(MONTH).between(*[(cal.trading_date_int(F.lit(c)) / 100).cast("int") for c in (old, new)])
        row = F.struct("listed", "present")
        days = (instants.where(F.col(MONTH).isin(touched) | passed).groupBy(*DAY_KEY)
                .agg(F.collect_list(F.when(F.col("step") < step, row)).alias("earlier"), F.collect_list(row).alias("rows")))
        days = days.select(*DAY_KEY, _alarms(F.col("earlier"), old).alias("before"), _alarms(F.col("rows"), new).alias("after"))
        # A silence that goes on keeps its alarm; one that got shorter was cut by a late bar.
        withdrawn = F.filter("before", lambda b: ~F.exists("after", lambda a: (a["first"] == b["first"]) & (a["n"] >= b["n"])))
        raised = F.filter("after", lambda a: ~F.exists("before", lambda b: (a["first"] == b["first"]) & (a["n"] >= b["n"])))

        def events(alarms: Column, name: str) -> Column:
            return F.transform(alarms, lambda a: F.struct(a["first"].alias("silent_from_utc"), a["n"].alias("n_minutes"), F.lit(name).alias("event")))

        changes = F.concat(events(withdrawn, "withdrawn"), events(raised, "raised"))
        self._put("log", step, days.select(*DAY_KEY, F.inline(changes)).withColumn("clock_utc", F.lit(new).cast("bigint")))

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: keep its instants, move the clock, log the alarms that changed."""
        step = 2 * batch_id
        instants = (day_instants(batch).groupBy(*DAY_KEY).agg(F.max("_listed").alias("listed"), F.collect_set("_ts").alias("present")))
        latest, last_day = batch.agg(F.max(F.floor(F.col("ts_start_utc") / 60) * 60), F.max("trading_date_ct_int")).first()
        if latest is None:
            return
        self._put("instants", step, instants.withColumn(MONTH, month_of()))
        old, day = self._clock(step)
        new = max(latest, old or latest)
        self._put("clock", step, self.spark.createDataFrame([(new, max(last_day, day or last_day))], "clock_utc bigint, last_day int"))
        self._log_changes(step, old, new)

    def close_days(self, after_batch: int) -> None:
        """Let the clock run to the end of the latest trading day, when no more of its bars are to come."""
        step = 2 * after_batch + 1
        old, day = self._clock(step)
        if old is None:
            return
        end = self.spark.range(1).select(cal.trading_day_end_utc(F.lit(day))).first()[0]
        new = max(old, end)
        self._put("clock", step, self.spark.createDataFrame([(new, day)], "clock_utc bigint, last_day int"))
        self._put("instants", step, self.read("instants").drop("step").limit(0))
        self._log_changes(step, old, new)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> int:
        """Stream the bar files under a path until none is left; return the number of the last micro-batch."""
        stream = parquet_stream(self.spark, source, schemas.MINUTE_BARS, max_files_per_trigger)
        q = (stream.writeStream.foreachBatch(self.take).option("checkpointLocation", os.path.join(self.out_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return (self.read("clock").agg(F.max("step")).first()[0] or 0) // 2

    def standing(self) -> DataFrame:
        """The alarms that stand now, with the length of each silence so far."""
        clock, _ = self._clock(2**62)
        days = self.read("instants").groupBy(*DAY_KEY).agg(F.collect_list(F.struct("listed", "present")).alias("rows"))
        alarms = days.select(*DAY_KEY, F.inline(_alarms(F.col("rows"), clock)))
        return alarms.select(*DAY_KEY, F.col("first").alias("silent_from_utc"), (F.col("first") + 60 * SILENT_MINUTES).alias("alarm_at_utc"),
                             F.col("n").alias("n_minutes"))
