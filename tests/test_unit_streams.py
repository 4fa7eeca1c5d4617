"""Unit streams fed in batches and restarted end with what SQL says about all messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sirenworks.sources.tables import read_messages
from sirenworks.streaming import units
from tests.compare import duck, rows_of_duck, rows_of_spark, same_bag

STREAMS = {
    "board": (units.unit_status_board_stream, units.unit_status_board_result, units.UNIT_STATUS_BOARD_SQL),
    "silent": (units.silent_units_stream, units.silent_units_result, units.SILENT_UNITS_SQL),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_ends_like_the_batch_answer(spark, odd, scratch, name):
    run, result, sql = STREAMS[name]
    landing, base = f"{scratch}/{name}/in", f"{scratch}/{name}/state"
    messages = read_messages(spark, odd)
    cuts = ["2019-01-01", "2019-03-05 10:00", "2019-08-01", "2030-01-01"]
    for start, end in zip(cuts, cuts[1:]):
        part = messages.where((F.col("received_ts") >= start) & (F.col("received_ts") < end))
        part.coalesce(1).write.mode("append").parquet(landing)
        if end != cuts[2]:
            run(spark, landing, base, files_per_batch=1)
    run(spark, landing, base, files_per_batch=1)
    ok, msg = same_bag(rows_of_spark(result(spark, base)), rows_of_duck(duck(odd), sql))
    assert ok, msg


def test_a_replayed_batch_changes_nothing(spark, odd, scratch):
    # The board's checkpoint is new, so all batches are merged a second time into the same board.
    landing, base = f"{scratch}/replay/in", f"{scratch}/replay/state"
    read_messages(spark, odd).repartition(3).write.parquet(landing)
    for checkpoint in ("first", "second"):
        paths = units.unit_status_board_stream(spark, landing, base, files_per_batch=1)
        found = rows_of_spark(units.unit_status_board_result(spark, base))
        if checkpoint == "first":
            before = found
            source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.checkpoint)
            source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, source.suffix("_old"))
    ok, msg = same_bag(found, before)
    assert ok, msg


def test_silences_need_no_python_worker(spark, odd):
    # A Python call for each dispatch took most of the time.
    known = spark.createDataFrame([], units.DISPATCHES)
    found = units.silences(known, read_messages(spark, odd), F.lit("2030-01-01").cast("timestamp_ntz"), 60)
    assert "Python" not in found._jdf.queryExecution().toString() and "Pandas" not in found._jdf.queryExecution().toString()
