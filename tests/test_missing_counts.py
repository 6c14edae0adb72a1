"""Tests that missing-hour estimates beat the label-count baseline without target leakage."""

from datetime import timedelta

from pyspark.sql import functions as F

from shiftledger import PlantTables
from shiftledger.plans.predictions import missing_hour_estimates
from tests.compare import sorted_records, run_sql
from tests.tables import at, make_label, make_plant_lines, snapshot


def test_estimates_beat_label_baseline_on_holdout_hours(spark, sample_dir):
    holdout = (
        missing_hour_estimates(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset="actual")
    )
    mae = (
        holdout[["estimate", "baseline"]].sub(holdout.actual, axis="rows").abs().mean()
    )
    assert len(holdout) > 1000
    assert mae.estimate < 0.5 * mae.baseline


def test_estimates_every_missing_hour_without_leaking_future_counts(spark, messy_dir):
    tables = PlantTables.from_parquet(spark, messy_dir)
    estimates = sorted_records(missing_hour_estimates(spark, tables))
    missing_hours = sorted_records(
        run_sql("missing_hours", messy_dir), "line", "hour_end", "warehouse"
    )
    assert [row[:4] for row in estimates if row[2] is None] == [
        (line, hour_end, None, max(labelled_bottles, 0))
        for line, hour_end, labelled_bottles in missing_hours
    ]
    assert all(0 <= row[4] < float("inf") for row in estimates)

    perturbed_count = F.expr(
        "if(t_stamp >= TIMESTAMP_NTZ '2024-01-24 00:30', cnt * 3, cnt)"
    )
    perturbed_tables = tables.replaced(
        line_hours=tables.line_hours.withColumn("cnt", perturbed_count),
        print_log=tables.print_log.repartition(5),
    )
    perturbed_estimates = sorted_records(
        missing_hour_estimates(spark, perturbed_tables)
    )
    assert [row[4] for row in perturbed_estimates] == [row[4] for row in estimates]


def test_learns_lag_and_yield_per_line_and_falls_back_without_labels(
    spark, make_tables
):
    """Line 8 labels half its bottles with a ten-minute lag. Line 9 has no label printer."""
    snapshots, labels = [], []
    for hour in range(24):
        start, pallet_size = at(f"{hour:02}:00"), 100 + 50 * (hour % 3)
        labels += [
            make_label(start + timedelta(minutes=10 + n), pallet_size)
            for n in range(5, 65, 5)
        ]
        if hour != 20:
            end = start + timedelta(hours=1)
            snapshots += [
                snapshot(end, "8", cnt=24 * pallet_size),
                snapshot(end, "9", cnt=700),
            ]
    data_dir = make_tables(
        plant_lines=make_plant_lines("8", "9"), line_hours=snapshots, print_log=labels
    )
    midnight = at("00:00", 1)
    assert sorted_records(
        missing_hour_estimates(spark, data_dir, midnight, midnight)
    ) == [
        ("8", at("21:00"), None, 2250, 4800),
        ("9", at("21:00"), None, 0, 700),
    ]
