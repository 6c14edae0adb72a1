"""Check that models recover a known signal from data with duplicates, nulls and outliers."""

import random
from datetime import timedelta

import pytest

from shiftledger.plans import predictions
from tests.compare import sorted_records
from tests.tables import (
    MONDAY,
    at,
    make_log_entry,
    make_label,
    plan,
    make_run,
    snapshot,
)

DAYS = 23  # from MONDAY to the end of the prediction week
LAST_DAY = DAYS - 1


def test_forecast_learns_output_level_and_idle_weekends_per_line(spark, make_tables):
    snapshots = []
    labels = [make_label(None, 5), make_label(at("09:00"), 10**6, "small")]
    for day in range(DAYS):
        for hour in ("01:00", "09:00", "17:00"):
            for line, bottles in (("small", 1000), ("large", 9000), ("nonstop", 4000)):
                snapshots += 2 * [
                    snapshot(at(hour, day), line, is_24_7=line == "nonstop")
                ]
                if line == "nonstop" or day % 7 < 5:
                    labels.append(make_label(at(hour, day), bottles, line))
    snapshots.append(snapshot(at("09:00", LAST_DAY), "new", is_24_7=None))

    data_dir = make_tables(line_hours=snapshots, print_log=labels)
    forecast_df = predictions.shift_output_forecast(spark, data_dir)
    unaffected_df = forecast_df.filter(
        "line <> 'new' AND NOT (weekday(shift_date) = 0 AND shift = 2)"
    )
    expected = {(bottles, bottles) for bottles in (0, 1000, 4000, 9000)}
    assert set(sorted_records(unaffected_df, "actual", "predicted")) == expected
    assert forecast_df.filter("line = 'new' AND predicted = baseline").count() == 1


def test_fault_risk_rises_during_fault_bursts(spark, make_tables):
    rng, snapshots = random.Random(6), []
    for line in "abc":
        in_burst = False
        for hour in range(DAYS * 24):
            in_burst = rng.random() < (0.9 if in_burst else 0.02)
            fault_seconds = rng.choice([*20 * [900 * in_burst], None, -5])
            row = snapshot(
                at("01:00") + timedelta(hours=hour), line, time_fltstp=fault_seconds
            )
            snapshots += rng.choice([*18 * [1], 0, 2]) * [row]

    risk_df = predictions.fault_risk_next_hour(spark, make_tables(line_hours=snapshots))
    (_, no_fault_risk), (_, fault_risk) = sorted_records(
        risk_df.groupBy("had_fault").avg("risk")
    )
    assert fault_risk > 5 * no_fault_risk


def test_run_length_model_learns_pack_size_and_line_effects(spark, make_tables):
    slowdowns = {("a", 6): 1.1, ("a", 12): 1.6, ("b", 6): 1.5, ("b", 12): 2.0}
    runs = [
        make_run(6, at("00:10"), at("00:05"), "a"),
        make_run(6, at("00:20"), at("00:20", day=9), "a"),
    ]
    for i in range(DAYS * 12):
        start = at("00:00") + timedelta(hours=2 * i)
        for (line, pack), slowdown in slowdowns.items():
            finish = start + timedelta(minutes=15 + 60 * slowdown)
            runs += [
                make_run(pack, start, finish, line, setup_time=15),
                make_run(pack, start, None, line),
            ]

    data_dir = make_tables(
        job_runs=runs, job_plan=[plan(size, pack_size=size) for size in (6, 12)]
    )
    predicted = sorted_records(
        predictions.run_length_model(spark, data_dir),
        "line",
        "job",
        "predicted_minutes",
    )
    assert len(predicted) == 7 * 12 * len(slowdowns)
    for line, pack, minutes in predicted:
        assert minutes == pytest.approx(15 + 60 * slowdowns[line, pack], abs=1.5)


def test_issue_classifier_handles_non_ascii_text_and_long_comments(spark, make_tables):
    # These comments are synthetic test data.
    comments = {
        "Capper": "cap chute jammed",
        " LABELLER ": "étiquette déchirée",
        "Packer": "纸箱 卡住",
    }
    training_rows = [
        make_log_entry(description=name, problemdetails=text)
        for name, text in comments.items()
    ]
    scoring_rows = [
        make_log_entry(
            transdate=MONDAY + timedelta(days=LAST_DAY),
            starttime=i,
            actiondescription=text,
        )
        for i, text in enumerate(["0123 " * 5000 + "Chute!", "ÉTIQUETTE", "卡住", None])
    ]
    predicted_df = predictions.issue_category_model(
        spark, make_tables(time_log=5 * training_rows + scoring_rows)
    )
    *non_blank, blank = sorted_records(
        predicted_df, "row_no", "predicted", "confidence"
    )
    assert [activity for _, activity, _ in non_blank] == [
        "capper",
        "labeller",
        "packer",
    ]
    assert all(confidence > 0.9 for *_, confidence in non_blank)
    assert blank[2] == pytest.approx(1 / 3)


@pytest.mark.parametrize(
    "causes", [["fltstp", "usrstp"], ["fltstp", "infstp", "outstp", "safstp"]]
)
def test_weeks_with_same_dominant_stop_cause_share_a_cluster(
    spark, make_tables, causes
):
    snapshots = [
        snapshot(
            at("09:00", 7 * week),
            cause,
            time_miscstp=noise,
            **{f"time_{cause}": 100 + week},
        )
        for cause in causes
        for week, noise in enumerate([0, None, -40])
    ]
    data_dir = make_tables(
        line_hours=[*snapshots, snapshot(at("09:00"), "never stopped")]
    )
    assignments = set(
        sorted_records(
            predictions.stop_profile_clusters(spark, data_dir), "line", "cluster"
        )
    )
    assert sorted(line for line, _ in assignments) == causes
    assert sorted(cluster for _, cluster in assignments) == list(range(len(causes)))
