"""The CSV feed parser agrees with a line-by-line Python reading of the same rules."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sirenworks.schema import SOURCE_NAMES
from sirenworks.sources import loading
from sirenworks.sources.csv_files import csv_infer_schema, csv_scan, write_calls_csv
from sirenworks.sources.tables import read_calls, read_feed_lines
from tests.compare import same_bag
from tests.feed_model import parse_files


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _model(tables):
    rows = pq.read_table(f"{tables}/call_feed_lines.parquet").to_pylist()
    return parse_files((r["file_name"], r["line_no"], r["line"]) for r in rows), len(rows)


def test_load_matches_model(spark, tables):
    (records, quarantine, other), n_lines = _model(tables)
    report = loading.load_calls_csv(spark, read_feed_lines(spark, tables), database="t_feed_load")
    got = [tuple(r) for r in spark.table(report.table).collect()]
    assert report.rows_read == report.rows_stored == len(records)
    ok, msg = same_bag(got, records, places=5)
    assert ok, msg
    again = loading.load_calls_csv(spark, read_feed_lines(spark, tables), database="t_feed_load")
    assert again.rows_stored == len(records)


def test_quarantine_matches_model(spark, tables):
    (records, quarantine, other), n_lines = _model(tables)
    report = loading.validate_feed_quarantine(spark, read_feed_lines(spark, tables), database="t_feed_check")
    got = [tuple(r) for r in spark.table(report.extra["quarantine_table"]).collect()]
    ok, msg = same_bag(got, quarantine)
    assert ok, msg
    assert report.rows_stored + len(quarantine) + other == n_lines


def test_csv_round_trip_is_exact(spark, sf001, scratch):
    calls = read_calls(spark, sf001)
    path = f"{scratch}/csv_round_trip"
    write_calls_csv(calls, path)
    back = csv_scan(spark, path)
    ok, msg = same_bag([tuple(r) for r in back.collect()], [tuple(r) for r in calls.collect()], places=7)
    assert ok, msg


def test_reordered_header_is_refused_by_checked_reader(spark, scratch):
    path = f"{scratch}/reordered_csv"
    header = list(SOURCE_NAMES)
    header[0], header[1] = header[1], header[0]
    spark.createDataFrame([(",".join(header),), (",".join(["1"] * 28),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)
    with pytest.raises(Exception):
        csv_scan(spark, path).collect()


def write_files(spark, lines, path: str) -> None:
    """One text file for each file_name, its lines in order."""
    rows = lines.select("file_name", "line_no", F.col("line").alias("value")).repartition("file_name")
    rows.sortWithinPartitions("file_name", "line_no").drop("line_no").write.partitionBy("file_name").text(path)


def test_folder_load_reads_large_files_in_splits(spark, tables, scratch):
    lines = read_feed_lines(spark, tables).dropDuplicates(["file_name", "line_no"])
    path = tempfile.mkdtemp(dir=scratch) + "/files"
    write_files(spark, lines, path)
    (records, _, _) = parse_files(tuple(r) for r in lines.select("file_name", "line_no", "line").collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000b")
    try:
        for _ in range(2):
            report = loading.load_calls_folder(spark, path, database="t_folder")
            assert report.rows_read == report.rows_stored == len(records)
        ok, msg = same_bag([tuple(r) for r in spark.table(report.table).collect()], records, places=5)
        assert ok, msg
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_one_file_with_its_header_repeated(spark, scratch):
    # Made-up file: its header stands twice more among the records, which makes two records of text.
    header = ",".join(SOURCE_NAMES)
    lines = [header, "7" + "," * 27, header, "", header, "8,U1\r"]
    path = f"{scratch}/repeated_header"
    rows = [("a", i + 1, line) for i, line in enumerate(lines)]
    write_files(spark, spark.createDataFrame(rows, "file_name string, line_no long, line string"), path)
    report = loading.load_calls_folder(spark, path, database="t_one_file")
    found = sorted((str(r.call_number), str(r.unit_id)) for r in spark.table(report.table).collect())
    assert found == [("7", "None"), ("8", "U1"), ("None", "UnitID"), ("None", "UnitID")]


def test_types_are_inferred_from_all_values(spark):
    rows = [("1", "1", "x", None, "true", "2018-01-02"), ("02", "2.5", "1", None, None, "2018-01-03")]
    found = loading.infer_types(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string"))
    assert found == {"a": "int", "b": "double", "c": "string", "d": "string", "e": "boolean", "f": "date"}


def test_inferred_schema_of_written_calls(spark, sf001, scratch):
    path = f"{scratch}/inferred_csv"
    write_calls_csv(read_calls(spark, sf001), path)
    found = dict(csv_infer_schema(spark, path).dtypes)
    wanted = {"CallNumber": "int", "UnitID": "string", "ALSUnit": "boolean", "Delay": "double", "CallDate": "string", "NumAlarms": "int"}
    assert {c: found[c] for c in wanted} == wanted


def test_written_csv_files_are_compressed(spark, sf001, scratch):
    write_calls_csv(read_calls(spark, sf001), f"{scratch}/packed_csv")
    back = csv_scan(spark, f"{scratch}/packed_csv")
    assert back.count() == read_calls(spark, sf001).count() and all(f.endswith(".csv.gz") for f in back.inputFiles())
