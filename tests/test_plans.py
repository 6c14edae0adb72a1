"""Check the physical plan properties that determine whether a query scales on a large cluster."""

import re
from datetime import date, timedelta
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shiftledger import PlantTables
from shiftledger.jobs import publish
from shiftledger.operators.messages import build_report_messages
from shiftledger.operators.skew import (
    TASK_ROWS_CONF,
    block_join,
    build_hot_key_condition,
)
from shiftledger.plans import hours, performance, production, reports, upkeep
from shiftledger.plans.catalog import QUERIES
from shiftledger.sources.plant_store import PlantStore
from tests.compare import sorted_records
from tests.shuffles import shuffle_partition_sizes
from tests.tables import MONDAY, at, make_label, make_plant_lines, make_run, snapshot
from tests.tables import plan as planned


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if "output" not in query.__annotations__],
)
def test_no_nested_loop_joins_python_udfs_or_global_windows(
    spark, messy_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, messy_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|rangepartitioning", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_hourly_report_shuffles_each_input_once(spark, messy_dir, plan_of):
    plan = plan_of(hours.hourly_performance(spark, messy_dir))
    assert plan.count("FileScan") == 4
    assert len(re.findall(r"Exchange hashpartitioning\(job#", plan)) == 2
    assert len(re.findall(r"Exchange hashpartitioning\(line#.*\n.*partial_", plan)) == 3
    assert plan.count("Exchange") == 5


@pytest.mark.parametrize(
    "name", ["hourly_performance", "job_hour_overlap", "line_report_pages"]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, messy_dir, settings, capsys, name
):
    """The JVM won't JIT-compile methods over 8,000 bytes, so they run several times slower."""
    settings({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, messy_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_worst_shifts_uses_partial_window_group_limit(spark, messy_dir, plan_of):
    plan = plan_of(performance.worst_shifts(spark, messy_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_selection_is_pushed_down_to_file_scans(spark, messy_dir, plan_of):
    plan = plan_of(hours.selected_line_performance(spark, messy_dir))
    for column in ("t_stamp", "man_t_stamp", "finish_time"):
        assert f"GreaterThanOrEqual({column}" in plan
    for column in ("t_stamp", "man_t_stamp", "start_time"):
        assert f"LessThanOrEqual({column}" in plan
    assert plan.count("StringEndsWith(line,8)") == 3
    assert "time_fltstp" not in plan


def test_report_from_store_prunes_date_partitions(spark, messy_dir, tmp_path, plan_of):
    upkeep.load_plant_tables(spark, messy_dir, str(tmp_path))
    stored = PlantStore(spark, str(tmp_path)).over(
        PlantTables.from_parquet(spark, messy_dir)
    )
    plan = plan_of(
        reports.shift_report(spark, stored, date(2024, 1, 29), date(2024, 1, 29))
    )
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[[^]]*data_date#\d+ <= 2024-01-(29|30)", plan
            )
        )
        == 3
    )


def test_heavily_duplicated_runs_trigger_skew_joins(
    spark, messy_dir, settings, plan_of
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    tables = PlantTables.from_parquet(spark, messy_dir)
    bounds = [f"TIMESTAMP_NTZ '2024-01-30 {clock}'" for clock in ("08:10", "08:20")]
    duplicates_df = spark.range(200_000, numPartitions=8).selectExpr(
        "5L", "'8'", *bounds, "0", "id % 2"
    )
    result_df = production.job_hour_minutes(
        spark, tables.replaced(job_runs=tables.job_runs.union(duplicates_df))
    )
    assert len(result_df.toArrow()) > 200_000
    assert plan_of(result_df).count("SortMergeJoin(skew=true)") == 2


@pytest.mark.parametrize(
    "key, rows_per_task, crowded",
    [
        ("id % 100", 1_000_000, 0),
        ("if(id % 3 = 0, 0, id)", 5000, 1),
        ("if(id % 3 = 0, NULL, id % 100)", 150, 100),
        ("id % 2000", 1, 2000),
    ],
)
def test_detects_hot_keys(spark, settings, key, rows_per_task, crowded):
    settings({TASK_ROWS_CONF: str(rows_per_task)})
    df = spark.range(30_000).select(F.expr(key).alias("key"))
    assert (
        len(sorted_records(df.filter(build_hot_key_condition(df, "key")).distinct()))
        == crowded
    )


@pytest.mark.parametrize(
    "name",
    ["job_warehouse_output", "changeover_print_gap", "print_gap_quantiles_approx"],
)
def test_labels_are_counted_once_and_shuffled_once(spark, messy_dir, plan_of, name):
    tables = PlantTables.from_parquet(spark, messy_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    labels_df = tables.print_log.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(50)))
    )
    QUERIES[name](
        spark,
        tables.replaced(print_log=labels_df.mapInArrow(count_rows, labels_df.schema)),
    )
    assert rows_read.value == labels_df.count()

    nodes = (
        plan_of(QUERIES[name](spark, tables)).split("print_log.parquet")[0].splitlines()
    )
    ancestors, depth = [], len(nodes[-1])
    for node in reversed(nodes[1:]):
        if (indent := re.search(r"\w", node).start()) < depth:
            ancestors, depth = [*ancestors, node], indent
    shuffle_inputs = [
        child for child, node in pairwise(ancestors) if "Exchange" in node
    ]
    assert sum("partial_" not in child for child in shuffle_inputs) == 1


def test_message_bodies_are_not_reshuffled(spark, messy_dir, plan_of):
    scope_df = reports.report_scope(spark, messy_dir)
    pages_df = reports.line_report_pages(spark, messy_dir)
    plants_df = PlantTables.from_parquet(spark, messy_dir).plants
    plan = plan_of(build_report_messages(pages_df, scope_df, plants_df))
    assert "Exchange" not in plan[: plan.index("collect_list")]


@pytest.mark.parametrize(
    "lines, narrowing",
    [(2, r"PushedFilters: .*In\(line(id)?, "), (100, "LeftSemi, BuildRight")],
)
def test_scheduled_report_reads_only_its_plants_lines(
    spark, make_tables, plan_of, monkeypatch, lines, narrowing
):
    line_names = [str(number) for number in range(lines)]
    data_dir = make_tables(
        plants=[{"plant_id": 1}, {"plant_id": 2}],
        plant_lines=[
            *make_plant_lines(*line_names),
            {"line": "other", "plant_id": 2, "report_from": MONDAY},
        ],
        report_runs=[{"plant_id": 1, "run_time": at("16:05", 3)}],
        job_plan=[planned(1)],
        job_runs=[
            make_run(1, at("08:00"), at("10:00"), line)
            for line in (*line_names, "other")
        ],
        line_hours=[snapshot(at("09:00"), line) for line in (*line_names, "other")],
    )
    line_pages_spy = Mock(wraps=publish.line_pages)
    monkeypatch.setattr(publish, "line_pages", line_pages_spy)
    messages_df = reports.scheduled_shift_reports(spark, data_dir)
    assert sorted_records(messages_df, "lines_reported", "scheduled_bottles") == [
        (lines, 6000 * lines)
    ]

    _, cells_df, log_df, _ = line_pages_spy.call_args.args
    assert len(re.findall(narrowing, plan_of(cells_df) + plan_of(log_df))) == 4
    assert sorted_records(cells_df, "line") == sorted(zip(line_names))


def test_block_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("id % 300 div 290 AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = block_join(left_df, right_df, ["key"], block_rows=4)
    assert sorted_records(joined_df, "key", "a", "b") == sorted_records(
        left_df.join(right_df, "key")
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(sorted_records(partition_counts_df, "count")) < (290 * 290 / 3,)


def test_label_attribution_parallelism_scales_with_row_count(
    spark, make_tables, settings
):
    settings({TASK_ROWS_CONF: "1000"})
    labels = [
        make_label(at("08:00") + timedelta(seconds=n), 1, str(n % 800))
        for n in range(40_000)
    ]
    output_df = production.job_warehouse_output(spark, make_tables(print_log=labels))
    assert max(map(max, shuffle_partition_sizes(output_df))) < 2000
    assert sorted_records(output_df, "job", "bottles") == 800 * [(0, 50)]
