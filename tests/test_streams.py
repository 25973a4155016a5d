"""Streaming rollups end equal to the batch rollups, whatever the arrival order."""

import os
from sessionbars.sources import tables
from sessionbars.streaming import silence_alarms


def _five_files(spark, data_root, name, folder):
    table = tables.read_table(spark, os.path.join(data_root, "odd"), name)
    table.repartition(5).write.parquet(folder)
    return table


def test_small_files_move_the_alarm_clock_once(spark, data_root, scratch_dir):
    src = os.path.join(scratch_dir, "bars")
    _five_files(spark, data_root, "minute_bars", src)
    alarms = silence_alarms.SilenceAlarms(spark, os.path.join(scratch_dir, "out"))
    assert alarms.run(src) == 0 and alarms.read("clock").count() == 1
