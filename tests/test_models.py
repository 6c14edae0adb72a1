"""Tests of the models against reference solutions, on holdout data and for data leakage."""

import random
import string
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiftledger import PlantTables
from shiftledger.models import speed_effects
from shiftledger.models.issue_themes import NO_THEME
from shiftledger.plans import predictions
from tests.compare import assert_same_rows, sorted_records, run_sql
from tests.tables import (
    at,
    make_log_entry,
    hourly_snapshots,
    make_label,
    plan,
    make_run,
    snapshot,
)

TIMER_COLUMNS = ["time_stp", "time_setup", "time_break"]
LAST_WEEK = 18  # Offset in days from the test Monday to a day in the prediction week


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_regression_and_outlier_hours_match_numpy(spark, data_dir):
    fits = to_pandas(predictions.line_output_regression(spark, data_dir)).set_index(
        "line"
    )
    counters = (
        run_sql("hourly_counters", data_dir)
        .to_pandas()
        .dropna(subset=["cnt", *TIMER_COLUMNS])
    )
    outliers = []
    for line, hours in counters.groupby("line"):
        design_matrix = np.column_stack([np.ones(len(hours)), hours[TIMER_COLUMNS]])
        train_mask = ((hours.cnt >= 0) & (hours.running >= 0)).to_numpy()
        coefficients = np.linalg.lstsq(
            design_matrix[train_mask], hours.cnt[train_mask]
        )[0]
        residuals = hours.cnt - design_matrix @ coefficients
        rmse = np.sqrt((residuals[train_mask] ** 2).mean())
        assert fits.loc[line].tolist() == pytest.approx(
            [train_mask.sum(), *coefficients, rmse], rel=1e-8
        )
        outliers += [
            (line, *row)
            for row in zip(hours.hour_end, residuals / rmse)
            if abs(row[1]) > 3
        ]

    actual = sorted_records(
        predictions.unusual_hours(spark, data_dir),
        "line",
        "hour_end",
        "score",
        "direction",
    )
    assert actual == [
        (line, hour, pytest.approx(score), "low" if score < 0 else "high")
        for line, hour, score in sorted(outliers)
    ]


def test_regression_requires_enough_hours_and_non_collinear_timers(spark, make_tables):
    rng, rows = random.Random(1), []
    for hour in range(30):
        stop, setup, pause = (60 * rng.randrange(10) for _ in range(3))
        count = 6000 - stop - 2 * setup - 3 * pause
        break_by_line = {
            "exact": pause,
            "constant": 601,
            "dependent": stop + setup + 7,
            "short": pause,
        }
        rows += [
            snapshot(
                at("00:00") + timedelta(hours=hour), line, cnt=count, time_stp=stop
            )
            | {"time_setup": setup, "time_break": seconds}
            for line, seconds in break_by_line.items()
            if line != "short" or hour < 23
        ]
    input_dir = make_tables(line_hours=rows)
    constant, dependent, exact = sorted_records(
        predictions.line_output_regression(spark, input_dir)
    )
    assert constant[1:] == dependent[1:] == (30, None, None, None, None, None)
    assert exact[1:] == pytest.approx((30, 6000, -60, -120, -180, 0), abs=1e-8)
    assert predictions.unusual_hours(spark, input_dir).isEmpty()


def assert_least_squares(cells: pd.DataFrame) -> None:
    design_matrix = pd.get_dummies(cells[["line", "pack_size"]].astype(str)).to_numpy(
        float
    )
    weights = np.sqrt(cells.hours.to_numpy())
    coefficients = np.linalg.lstsq(
        design_matrix * weights[:, None], cells.mean_speed * weights
    )[0]
    np.testing.assert_allclose(
        cells.fitted_speed, design_matrix @ coefficients, rtol=1e-8, atol=1e-8
    )
    np.testing.assert_allclose(
        cells.fitted_speed, cells.line_effect + cells.pack_effect
    )
    assert cells.groupby("line").line_effect.nunique().max() == 1
    assert cells.groupby("pack_size").pack_effect.nunique().max() == 1


def test_line_and_pack_effects_match_least_squares_fit(spark, data_dir):
    result = predictions.line_and_pack_effects(spark, data_dir).toArrow()
    assert_same_rows(result.select(range(4)), run_sql("speed_cells", data_dir))
    assert_least_squares(result.to_pandas())


def test_solver_handles_lines_with_disjoint_pack_sizes(spark):
    rng = random.Random(2)
    pack_sizes = {
        "a": [1, 2],
        "b": [2, 3],
        "c": [1, 2, 3, 4],
        "d": [5, 6],
        "e": [5, 6],
        "f": [7],
    }
    pack_sizes |= {"g": range(100, 200), "h": range(100, 200)}
    rows = [
        (line, size, rng.randint(1, 90), rng.random())
        for line in pack_sizes
        for size in pack_sizes[line]
    ]
    speeds_df = spark.createDataFrame(
        rows, "line string, pack_size int, hours long, mean_speed double"
    )
    assert_least_squares(to_pandas(speed_effects.fit_line_and_pack_effects(speeds_df)))


def test_forecast_beats_line_mean_baseline(spark, sample_dir):
    shifts = to_pandas(predictions.shift_output_forecast(spark, sample_dir))
    model_mae, baseline_mae = (
        (shifts[c] - shifts.actual).abs().mean() for c in ("predicted", "baseline")
    )
    assert len(shifts) > 200 and model_mae < 0.8 * baseline_mae


def test_fault_risk_meets_auc_and_calibration_thresholds(spark, sample_dir):
    hours = to_pandas(predictions.fault_risk_next_hour(spark, sample_dir))
    pos_scores = hours.risk[hours.had_fault].to_numpy()
    neg_scores = hours.risk[~hours.had_fault].to_numpy()
    assert (pos_scores[:, None] > neg_scores).mean() > 0.78
    assert 0.75 < hours.risk.mean() / hours.had_fault.mean() < 1.33


def test_run_length_model_beats_planned_duration(spark, sample_dir):
    runs = to_pandas(predictions.run_length_model(spark, sample_dir)).dropna()
    estimates = runs[["predicted_minutes", "planned_minutes"]]
    mae = estimates.sub(runs.actual_minutes, axis=0).abs().mean()
    assert len(runs) > 300 and mae.predicted_minutes < 0.75 * mae.planned_minutes


def test_issue_classifier_meets_accuracy_threshold(spark, sample_dir):
    entries = to_pandas(predictions.issue_category_model(spark, sample_dir)).dropna()
    assert (entries.predicted == entries.activity).mean() > 0.78


@pytest.mark.parametrize(
    "name, statement, is_valid",
    [
        ("shift_output_forecast", "forecast_shifts", "predicted BETWEEN 0 AND 1e9"),
        ("fault_risk_next_hour", "scored_hours", "risk BETWEEN 0 AND 1"),
        ("run_length_model", "predicted_runs", "predicted_minutes BETWEEN 1 AND 1e6"),
        (
            "issue_category_model",
            "entries_to_classify",
            "predicted <> '' AND confidence BETWEEN 0 AND 1",
        ),
    ],
)
def test_models_return_valid_predictions_for_exactly_the_expected_rows(
    spark, data_dir, name, statement, is_valid
):
    expected = run_sql(statement, data_dir)
    valid_df = getattr(predictions, name)(spark, data_dir).where(is_valid)
    assert_same_rows(valid_df.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "name, table, hidden, kept",
    [
        (
            "shift_output_forecast",
            "print_log",
            {"erp_quantity": "if(man_t_stamp < '2024-01-26', erp_quantity, 1)"},
            "if(shift_date <= '2024-01-26' AND shift = 1, predicted, 0)",
        ),
        (
            "fault_risk_next_hour",
            "line_hours",
            {
                c: f"if(t_stamp < '2024-01-26 11:30', {c}, 900)"
                for c in ("cnt_fltstp", "time_run")
            }
            | {"time_fltstp": "time_fltstp + if(t_stamp < '2024-01-26 11:30', 0, 900)"},
            "if(hour_end <= '2024-01-26 12:00', risk, 0)",
        ),
        (
            "run_length_model",
            "job_runs",
            {"finish_time": "if(start_time < '2024-01-24', finish_time, NULL)"}
            | {"active_time": "0L"},
            "predicted_minutes",
        ),
        (
            "issue_category_model",
            "time_log",
            {"description": "if(transdate < '2024-01-24', description, 'hidden')"},
            "predicted",
        ),
        (
            "stop_profile_clusters",
            "line_hours",
            {"cnt": "0L"},
            "concat(week_start, cluster)",
        ),
    ],
)
def test_predictions_are_independent_of_masked_data_and_row_order(
    spark, sample_dir, name, table, hidden, kept
):
    tables = PlantTables.from_parquet(spark, sample_dir)
    masked_df = tables.table(table).withColumns(
        {c: F.expr(expr) for c, expr in hidden.items()}
    )
    expected, actual = (
        sorted_records(
            getattr(predictions, name)(spark, source).selectExpr("line", kept)
        )
        for source in (tables, tables.replaced(**{table: masked_df.repartition(5)}))
    )
    assert expected == actual


def test_models_fall_back_without_training_data(spark, make_tables):
    input_dir = make_tables(
        line_hours=[snapshot(at("09:00", LAST_WEEK), time_fltstp=700)],
        print_log=[make_label(at("08:30", LAST_WEEK), 40)],
        job_runs=[make_run(1, at("08:00", LAST_WEEK), None, setup_time=10)],
        job_plan=[plan(1)],
        time_log=[make_log_entry(transdate=date(2024, 1, 26), description="Jam")],
    )
    assert sorted_records(predictions.shift_output_forecast(spark, input_dir))[0][
        3:
    ] == (40, 0, 0)
    assert sorted_records(predictions.fault_risk_next_hour(spark, input_dir))[0][
        2:
    ] == (True, 0.5)
    assert sorted_records(predictions.run_length_model(spark, input_dir))[0][3:] == (
        70,
        None,
        70,
    )
    assert sorted_records(predictions.issue_category_model(spark, input_dir))[0][
        4:
    ] == ("jam", None, 0)
    assert sorted_records(
        predictions.stop_profile_clusters(spark, input_dir), "cluster"
    ) == [(0,)]


@pytest.mark.parametrize("fault_seconds", [0, 900])
def test_models_handle_single_class_training_data(spark, make_tables, fault_seconds):
    input_dir = make_tables(
        line_hours=hourly_snapshots(at("23:00", day=15), 3, time_fltstp=fault_seconds),
        time_log=[
            make_log_entry(description="Jam"),
            make_log_entry(problemdetails="第9号"),
        ],
    )
    risks_df = predictions.fault_risk_next_hour(spark, input_dir)
    assert sorted_records(risks_df, "risk") == [(fault_seconds > 0,)]
    assert sorted_records(
        predictions.issue_category_model(spark, input_dir), "predicted"
    ) == [("jam",)]


def test_stop_profiles_form_four_compact_clusters(spark, sample_dir):
    result = predictions.stop_profile_clusters(spark, sample_dir).toArrow()
    assert_same_rows(
        result.drop_columns("cluster"), run_sql("stop_profiles", sample_dir)
    )

    profiles = result.to_pandas()
    shares = profiles.filter(like="share_")
    centroids = shares.groupby(profiles.cluster).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == profiles.cluster).all()
    assert (
        distances.min(axis=1).sum()
        < 0.35 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_themes_match_machine_parts_named_in_comments(spark, make_tables):
    # Synthetic comments: a machine part, a symptom and boilerplate that must not become a theme.
    rng = random.Random(4)
    activities_by_part = {
        "Cap chute": ["Capper"],
        "Torque head": ["Capper"],
        "Air dryer": ["A", "B", "C"],
    }
    symptoms = {"Cap chute": "jammed", "Torque head": "slipping", "Air dryer": "iced"}
    entries = [
        make_log_entry(
            description=activities[i % len(activities)],
            hours=0.5,
            problemdescription=f"{part} is {rng.choice([symptoms[part], 'noisy'])}",
            actiondescription="Called maintenance" if i % 2 else None,
        )
        for part, activities in activities_by_part.items()
        for i in range(30)
    ]
    themes_df = predictions.issue_topics(
        spark, make_tables(time_log=[*entries, make_log_entry(hours=-1)])
    )
    assert sorted_records(
        themes_df, "theme", "entries", "minutes", "activities", "main_activity"
    ) == [
        (NO_THEME, 1, 0, 0, None),
        ("air dryer", 30, 900, 3, "a"),
        ("cap chute", 30, 900, 1, "capper"),
        ("torque head", 30, 900, 1, "capper"),
    ]
    top_keywords = [
        keywords[:1] for _, keywords in sorted_records(themes_df, "theme", "keywords")
    ]
    assert top_keywords == [[], ["iced"], ["jammed"], ["slipping"]]


def test_theme_totals_reconcile_with_time_log(spark, data_dir):
    time_log_df = PlantTables.from_parquet(spark, data_dir).time_log
    expected_df = time_log_df.selectExpr(
        "count(*)", "sum(greatest(round(hours * 60), 0))"
    )
    actual_df = predictions.issue_topics(spark, data_dir).selectExpr(
        "sum(entries)", "sum(minutes)"
    )
    assert sorted_records(actual_df) == sorted_records(expected_df)


def test_issue_classifier_is_robust_to_singleton_classes(spark, sample_dir):
    tables = PlantTables.from_parquet(spark, sample_dir)
    typos_df = (
        tables.time_log.where("transdate < '2024-01-24'")
        .withColumn("copy", F.explode(F.lit([1, 2, 3])))
        .withColumn("description", F.concat(F.lit("typo "), F.xxhash64("*")))
        .drop("copy")
    )
    assert typos_df.select("description").distinct().count() > 5000
    noisy_tables = tables.replaced(time_log=tables.time_log.union(typos_df))
    entries = to_pandas(predictions.issue_category_model(spark, noisy_tables)).dropna()
    assert (entries.predicted == entries.activity).mean() > 0.78


def test_themes_include_rare_parts_and_exclude_boilerplate(spark, make_tables):
    # Part names are random letters. The last part is rare, as if it affected only one small line.
    rng = random.Random(5)
    parts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=7)) for _ in "ab")
        for _ in range(301)
    ]
    prefixes = ["", "", "Line stopped. ", "See handover. "]
    entries = [
        make_log_entry(
            description=f"activity {n % 9}",
            problemdescription=f"{prefixes[i % 4]}{part}, worn",
        )
        for n, part in enumerate(parts)
        for i in range(40 if n < 300 else 6)
    ]
    entries += [
        make_log_entry(description="activity 1", problemdescription="Line stopped")
    ] * 20
    themes_df = predictions.issue_topics(spark, make_tables(time_log=entries))
    expected = dict.fromkeys(parts, 40) | {parts[-1]: 6, NO_THEME: 20}
    assert dict(sorted_records(themes_df, "theme", "entries")) == expected


def test_run_length_model_does_not_cap_actual_to_planned_ratio(spark, make_tables):
    training_runs = [
        make_run(1, at("00:00", day), at("10:00", day)) for day in range(9)
    ]
    input_dir = make_tables(
        job_runs=[*training_runs, make_run(1, at("08:00", LAST_WEEK), None)],
        job_plan=[plan(1, duration=0.1)],
    )
    predicted = sorted_records(
        predictions.run_length_model(spark, input_dir), "predicted_minutes"
    )
    assert predicted == [(pytest.approx(600, rel=0.005),)]


@pytest.mark.parametrize("activities", [250, 1000])
def test_issue_classifier_handles_many_balanced_classes(spark, make_tables, activities):
    # Synthetic comments: no single token identifies an activity, only the combination of all three.
    def make_comment(activity_id: int) -> str:
        letters = (string.ascii_lowercase[int(digit)] for digit in f"{activity_id:03d}")
        return "stopped at " + " ".join(
            map("".join, zip(["unit", "part", "sign"], letters))
        )

    entries = [
        make_log_entry(
            transdate=at("00:00", day).date(),
            description=f"a{n}",
            problemdetails=make_comment(n),
        )
        for n in range(activities)
        for day in (0, 1, LAST_WEEK)
    ]
    classified = to_pandas(
        predictions.issue_category_model(spark, make_tables(time_log=entries))
    )
    assert len(classified) == activities
    assert (classified.predicted == classified.activity).all()
    assert classified.confidence.between(0.5, 0.99).all()
