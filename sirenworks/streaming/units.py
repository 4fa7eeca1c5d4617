"""Streams of the units' status messages: a live board of all units, and alerts for units that fall silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sirenworks.plans.units import status_name
from sirenworks.streaming.common import StreamPaths, files_stream, read_or_empty, run_to_end, write_batch

MESSAGES = "message_id bigint, call_number bigint, unit_id string, status string, status_ts timestamp_ntz, received_ts timestamp_ntz"
BOARD = "unit_id string, status string, call_number bigint, status_ts timestamp_ntz, message_id bigint"
ALERTS = "call_number bigint, unit_id string, silent_since timestamp_ntz, alert_ts timestamp_ntz, status string"
# Of a dispatch: when it was last heard of, whether that silence was told, and its latest status.
DISPATCHES = (
    "call_number bigint, unit_id string, last_heard timestamp_ntz, told boolean, status_ts timestamp_ntz, message_id bigint, status string,"
    " silent boolean, last boolean"
)


def messages_stream(spark: SparkSession, source_dir: str, pattern: str, files_per_batch: int) -> DataFrame:
    """Status messages arriving as Parquet files, oldest file first."""
    schema = spark.createDataFrame([], MESSAGES).schema
    return files_stream(spark, schema, source_dir, pattern, files_per_batch)


def latest_status(messages: DataFrame) -> DataFrame:
    """Each unit's message with the latest event time, ties going to the greater message_id."""
    row = F.struct("status_ts", "message_id", "status", "call_number")
    return messages.groupBy("unit_id").agg(F.max(row).alias("m")).select(
        "unit_id", "m.status", "m.call_number", "m.status_ts", "m.message_id"
    )


def unit_status_board_stream(
    spark: SparkSession, source_dir: str, base: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> StreamPaths:
    """Merge every micro-batch into a stored board with one row per unit.

    Two copies of the board take turns: a batch reads the one that the batch before it wrote and
    replaces the other. So a batch that is stopped and replayed finds its input unchanged and
    writes the same rows again. A late message never replaces a newer one.
    """
    paths = StreamPaths(base)

    def merge(batch: DataFrame, batch_id: int) -> None:
        news = batch.where("status IS NOT NULL").withColumn("status", status_name())
        known = read_or_empty(batch.sparkSession, f"{paths.sink}/copy_{(batch_id + 1) % 2}", BOARD)
        board = latest_status(known.unionByName(news.select(known.columns)))
        board.write.mode("overwrite").parquet(f"{paths.sink}/copy_{batch_id % 2}")

    query = (
        messages_stream(spark, source_dir, pattern, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return paths


def unit_status_board_result(spark: SparkSession, base: str) -> DataFrame:
    """The board after the last batch: the newer rows of its two copies."""
    copies = [read_or_empty(spark, f"{StreamPaths(base).sink}/copy_{i}", BOARD) for i in (0, 1)]
    return latest_status(copies[0].unionByName(copies[1]))


UNIT_STATUS_BOARD_SQL = """
SELECT unit_id, lower(trim(status)) AS status, call_number, status_ts, message_id FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY status_ts DESC, message_id DESC) AS place
  FROM unit_status_messages WHERE status IS NOT NULL) m
WHERE place = 1
"""


def silences(known: DataFrame, news: DataFrame, newest: Column, minutes: int) -> DataFrame:
    """The last state of each dispatch, and each moment after which it was not heard of for ``minutes``.

    ``known`` holds the states before the messages ``news``, and ``newest`` is the latest time at which any
    message was received. ``silent`` marks silences that were not told before, ``last`` the new states.
    """
    latest = F.when(F.col("status").isNotNull(), F.struct("status_ts", "message_id", "status"))
    dispatch = ["call_number", "unit_id"]
    heard = known.select(*dispatch, "last_heard", "told", latest.alias("latest")).unionByName(
        news.select(*dispatch, F.col("received_ts").alias("last_heard"), F.lit(False).alias("told"), latest.alias("latest"))
    )
    moments = heard.groupBy(*dispatch, "last_heard").agg(F.max("told").alias("told"), F.max("latest").alias("latest"))
    in_order = Window.partitionBy(*dispatch).orderBy("last_heard")
    followed = moments.select(
        *dispatch, "last_heard", "told",
        F.max("latest").over(in_order).alias("latest"),
        F.lead("last_heard").over(in_order).alias("next_heard"),
    )
    over = F.coalesce("next_heard", newest) > F.col("last_heard") + F.make_dt_interval(mins=F.lit(minutes))
    return followed.select(
        *dispatch, "last_heard", (F.col("told") | over).alias("told"), "latest.*",
        (over & ~F.col("told")).alias("silent"), F.col("next_heard").isNull().alias("last"),
    ).where("silent OR last")


def _silence(minutes: int) -> list[Column]:
    heard = F.col("last_heard")
    return [heard.alias("silent_since"), (heard + F.make_dt_interval(mins=F.lit(minutes))).alias("alert_ts")]


def silent_units_stream(
    spark: SparkSession, source_dir: str, base: str, minutes: int = 60, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> StreamPaths:
    """One alert, written exactly once, whenever a unit on a call sends nothing for ``minutes``.

    Messages arrive in the order in which they were received; those received before the newest one of
    earlier batches are too late and dropped. A silence is told once a message received after its
    limit has come in; a message that ends the silence afterwards withdraws no alert. Units that were
    last available again raise none. Two copies of the dispatches' states take turns, as those of the
    board do, so a replayed batch writes the same alerts and states again.
    """
    paths = StreamPaths(base)

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_or_empty(spark, f"{base}/dispatches/copy_{(batch_id + 1) % 2}", DISPATCHES).where("last")
        before = known.agg(F.max("last_heard")).first()[0]
        news = batch.withColumn("status", status_name())
        if before is not None:
            news = news.where(F.col("received_ts") >= F.lit(before))
        newest = news.agg(F.max("received_ts")).first()[0] or before
        copy = f"{base}/dispatches/copy_{batch_id % 2}"
        silences(known, news, F.lit(newest).cast("timestamp_ntz"), minutes).write.mode("overwrite").parquet(copy)
        alerts = spark.read.schema(DISPATCHES).parquet(copy).where("silent AND status != 'available'")
        write_batch(alerts.select("call_number", "unit_id", *_silence(minutes), "status"), paths.sink, batch_id)

    query = (
        messages_stream(spark, source_dir, pattern, files_per_batch)
        .writeStream.foreachBatch(follow)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return paths


def silent_units_result(spark: SparkSession, base: str) -> DataFrame:
    """All alerts so far."""
    return read_or_empty(spark, StreamPaths(base).sink, ALERTS).select("call_number", "unit_id", "silent_since", "alert_ts", "status")


SILENT_UNITS_SQL = """
WITH m AS (SELECT DISTINCT * FROM unit_status_messages),
heard AS (
  SELECT call_number, unit_id, received_ts, lead(received_ts) OVER (PARTITION BY call_number, unit_id ORDER BY received_ts) AS next_ts
  FROM (SELECT DISTINCT call_number, unit_id, received_ts FROM m) d),
silent AS (
  SELECT call_number, unit_id, received_ts AS since, received_ts + INTERVAL 60 MINUTE AS alert_ts FROM heard
  WHERE coalesce(next_ts > received_ts + INTERVAL 60 MINUTE, true)
    AND received_ts + INTERVAL 60 MINUTE < (SELECT max(received_ts) FROM m)),
known AS (
  SELECT s.*, lower(trim(m.status)) AS status,
    row_number() OVER (PARTITION BY s.call_number, s.unit_id, s.since ORDER BY m.status_ts DESC, m.message_id DESC) AS place
  FROM silent s JOIN m ON m.call_number = s.call_number AND m.unit_id = s.unit_id AND m.received_ts <= s.since AND m.status IS NOT NULL)
SELECT call_number, unit_id, since AS silent_since, alert_ts, status FROM known WHERE place = 1 AND status <> 'available'
"""
