"""Check loading, schema validation and filtering of the input tables."""

from datetime import date, datetime, timedelta, timezone
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shiftledger import PlantTables, Selection
from shiftledger.plans import hours, reports
from shiftledger.sources.schemas import SchemaError
from shiftledger.sources.workspace import get_shared_folder
from tests.compare import assert_same_rows, run_sql
from tests.tables import arrow_table, read_rows


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda df: df.drop("setup_time"), "job_runs: setup_time is missing"),
        (lambda df: df.withColumn("job", F.col("job").cast("string")), "job is string"),
        (lambda df: df.withColumn("start_time", F.now()), "expected timestamp_ntz"),
    ],
)
def test_report_fails_on_missing_column_or_wrong_type(
    spark, messy_dir, damage, complaint
):
    tables = PlantTables.from_parquet(spark, messy_dir)
    with pytest.raises(SchemaError, match=complaint):
        reports.shift_report(spark, tables.replaced(job_runs=damage(tables.job_runs)))


def test_catalog_tables_allow_different_column_case_and_extra_columns(spark, messy_dir):
    labels_df = PlantTables.from_parquet(spark, messy_dir).print_log
    labels_df = labels_df.withColumnRenamed("line", "Line").withColumn(
        "printer", F.lit(3)
    )
    labels_df.createTempView("print_log")
    try:
        result_df = hours.warehouse_hourly(spark, PlantTables.from_catalog(spark))
        assert_same_rows(result_df, run_sql("warehouse_hourly", messy_dir))
    finally:
        spark.catalog.dropTempView("print_log")


def test_reads_timestamp_ntz_when_inference_is_disabled(spark, messy_dir, settings):
    settings({"spark.sql.parquet.inferTimestampNTZ.enabled": "false"})
    assert_same_rows(
        hours.off_hourly(spark, messy_dir), run_sql("off_hourly", messy_dir)
    )


def test_jdbc_options_are_merged_per_table():
    session = MagicMock()
    table_options = {
        "print_log": {"dbtable": "labels", "partitionColumn": "man_t_stamp"}
    }
    with pytest.raises(SchemaError):
        PlantTables.from_jdbc(session, {"url": "jdbc:made-up"}, table_options).table(
            "print_log"
        )
    session.read.format("jdbc").options.assert_called_once_with(
        url="jdbc:made-up", preferTimestampNTZ="true", **table_options["print_log"]
    )


def test_cluster_requires_checkpoint_dir():
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)

    session.conf.get.return_value = "hdfs:///shared"
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_rejects_timezone_aware_datetimes(spark, messy_dir):
    with pytest.raises(ValueError, match="wall-clock"):
        hours.hourly_performance(spark, messy_dir, as_of=datetime.now(timezone.utc))


@pytest.mark.parametrize(
    "pattern, lines",
    [("%", None), ("_", {"1", "8"}), ("9_", {"9 "}), ("9", set()), ("\\8", set())],
)
def test_union_of_adjacent_selections_equals_full_result(
    spark, messy_dir, pattern, lines
):
    boundaries = [
        datetime(2023, 1, 1),
        datetime(2024, 1, 22, 9, 40),
        datetime(2024, 1, 30, 8),
        None,
    ]
    parts = [
        hours.selected_line_performance(spark, messy_dir, pattern, start, end).toArrow()
        for start, end in zip(boundaries, boundaries[1:])
    ]
    expected = run_sql("hourly_performance", messy_dir).select(parts[0].column_names)
    if lines is not None:
        expected = expected.filter(pc.field("line").isin(pa.array(lines, pa.string())))
    assert_same_rows(pa.concat_tables(parts), expected)


@pytest.mark.parametrize("name", ["shift_report", "shift_time_log"])
def test_date_and_line_filters_match_filtering_full_report(spark, messy_dir, name):
    first_date = date(2024, 1, 22)
    last_date = date(2024, 1, 29)
    lines = ["8", "9 "]
    shift_date = pc.field("shift_date")
    expected = run_sql(name, messy_dir).filter(
        (shift_date >= first_date)
        & (shift_date <= last_date)
        & pc.field("line").isin(lines)
    )
    assert len(expected) > 0
    assert_same_rows(
        getattr(reports, name)(spark, messy_dir, first_date, last_date, lines), expected
    )


def test_off_time_filters_by_timestamp_range_and_lines(spark, messy_dir):
    snapshots = sorted(
        read_rows(messy_dir, "line_hours"), key=lambda row: row["t_stamp"]
    )
    first_ts = snapshots[400]["t_stamp"]
    last_ts = snapshots[1200]["t_stamp"]
    snapshots_in_range = arrow_table(
        "line_hours",
        [row for row in snapshots if first_ts <= row["t_stamp"] <= last_ts],
    )

    result_df = hours.off_time_by_line(spark, messy_dir, ["8", "1"], first_ts, last_ts)
    assert result_df.columns[1:3] == ["line_8", "line_1"]
    expected = run_sql("off_time_by_line", messy_dir, line_hours=snapshots_in_range)
    assert_same_rows(result_df, expected.select(result_df.columns))


def test_sparse_dates_are_merged_into_limited_number_of_ranges():
    days = [date(2024, 1, 1) + timedelta(days=i * i) for i in range(40)]
    ranges = Selection.covering_days(days)
    assert len(ranges) == 16
    assert ranges[-1] == Selection.of_dates(days[-1], days[-1])
    assert all(
        any(span.start.date() <= day < span.end.date() for span in ranges)
        for day in days
    )
    assert Selection.covering_days([]) == []
