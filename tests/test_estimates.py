"""Tests that sketch-based estimates stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from shiftledger.operators.skew import TASK_ROWS_CONF
from shiftledger.plans import performance, production
from tests.compare import sorted_records, run_sql


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def assert_within_rank_error(values, quantiles, estimates, rank_error=0.002):
    values = np.sort(values)
    for quantile, estimate in zip(quantiles, estimates, strict=True):
        low = max(math.floor((quantile - rank_error) * len(values)) - 1, 0)
        high = min(math.ceil((quantile + rank_error) * len(values)), len(values) - 1)
        assert values[low] <= estimate <= values[high]


def test_rate_quantiles(spark, data_dir):
    hours = (
        run_sql("hourly_counters", data_dir)
        .to_pandas()
        .merge(table(data_dir, "plant_lines"))
    )
    groups = hours[hours.actual_rate > 0].groupby(["plant_id", "shift"]).actual_rate
    actual = sorted_records(performance.rate_quantiles_approx(spark, data_dir))
    for (key, rates), row in zip(groups, actual, strict=True):
        assert row[:3] == (*key, len(rates))
        assert_within_rank_error(rates, [0.1, 0.5, 0.9], row[3:])


@pytest.mark.parametrize("rows_per_task", [320, 1_000_000])
def test_print_gap_quantiles(spark, settings, data_dir, rows_per_task):
    settings({TASK_ROWS_CONF: str(rows_per_task)})
    timestamps = (
        table(data_dir, "print_log")[["line", "man_t_stamp"]].dropna().drop_duplicates()
    )
    groups = [
        (line, times)
        for line, times in timestamps.groupby("line").man_t_stamp
        if len(times) > 1
    ]
    actual = sorted_records(performance.print_gap_quantiles_approx(spark, data_dir))
    for (line, times), row in zip(groups, actual, strict=True):
        gaps = np.diff(np.sort(times)) / np.timedelta64(1, "s")
        assert row[:3] == (line, len(gaps), gaps.max())
        assert_within_rank_error(gaps, [0.5, 0.9, 0.99], row[3:])


def test_distinct_jobs(spark, data_dir):
    actual = sorted_records(production.distinct_jobs_approx(spark, data_dir))
    for row, exact in zip(
        actual, sorted_records(run_sql("distinct_jobs", data_dir)), strict=True
    ):
        assert row[:-1] == exact[:-1]
        assert row[-1] == pytest.approx(exact[-1], rel=0.03, abs=1)
