"""Check that reports over bucketed catalog tables avoid shuffling snapshots and labels."""

import re

import pytest

from shiftledger import PlantTables
from shiftledger.jobs.bucketing import BucketedTables
from shiftledger.plans import hours
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def published(spark, messy_dir, tmp_path_factory):
    """Publish the messy tables, appending line 8's facts and runs after the initial load."""
    tables = PlantTables.from_parquet(spark, messy_dir)
    incremental_tables = ("line_hours", "print_log", "job_runs")
    bucketed = BucketedTables(
        spark, "messy_plants", str(tmp_path_factory.mktemp("catalog"))
    )
    initial_dfs = {
        name: tables.table(name).filter("line IS DISTINCT FROM '8'")
        for name in incremental_tables
    }
    bucketed.publish(tables.replaced(**initial_dfs))
    for name in incremental_tables:
        bucketed.append(name, tables.table(name).filter("line = '8'"))
    bucketed.publish(tables)
    return PlantTables.from_catalog(spark, "messy_plants")


def test_bucketed_results_match_unbucketed_results(spark, published, messy_dir):
    expected = run_sql("hourly_performance", messy_dir)
    assert_same_rows(hours.hourly_performance(spark, published), expected)


def test_only_runs_and_job_plans_are_shuffled(spark, published, plan_of):
    plan = plan_of(hours.hourly_performance(spark, published))
    assert plan.count("Bucketed: true") == 2
    assert len(re.findall(r"Exchange hashpartitioning\(job#", plan)) == 2
    assert re.search(
        r"Exchange hashpartitioning\(line#.*\n.*partial_min\(duration", plan
    )
    assert plan.count("Exchange") == 3


def test_single_line_is_distributed_across_all_buckets(spark, published):
    files_df = (
        spark.table("messy_plants.print_log")
        .filter("line = '8'")
        .select("_metadata.file_name")
    )
    assert files_df.distinct().count() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError):
        BucketedTables(spark, "a; DROP TABLE b", str(tmp_path))
