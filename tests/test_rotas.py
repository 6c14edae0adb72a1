"""Check that rotas assign crews to calendar shifts and leave weekends and shutdowns unstaffed."""

from datetime import timedelta

import pytest

from shiftledger.operators.calendars import CalendarError
from shiftledger.plans import performance, reports
from tests.compare import sorted_records
from tests.plant_settings import pattern, make_rota
from tests.scans import count_scanned_partitions
from tests.tables import (
    MONDAY,
    at,
    make_label,
    make_plant_lines,
    plan,
    make_run,
    snapshot,
)

DAY_NIGHT_PATTERN = pattern(1, None, "6", "18")


def day(offset: int):
    return MONDAY + timedelta(days=offset)


def test_cycle_repeats_until_shutdown_and_night_shifts_use_start_date(
    spark, make_tables
):
    rotas = [*2 * make_rota(1, day(1), "AB", "B-"), *make_rota(1, day(4), "--")]
    data_dir = make_tables(
        plant_lines=make_plant_lines("8", "9"),
        shift_calendar=DAY_NIGHT_PATTERN,
        crew_rota=rotas,
    )
    shifts_df = reports.crew_shifts(spark, data_dir, as_of=at("18:00", 4))
    assert sorted_records(
        shifts_df, "shift_start", "staffing", "crew", "rest_hours", "week_hours"
    ) == [
        (at("06:00"), "no_rota", None, None, None),
        (at("18:00"), "no_rota", None, None, None),
        (at("06:00", 1), "staffed", "A", None, 12),
        (at("18:00", 1), "staffed", "B", None, 12),
        (at("06:00", 2), "staffed", "B", 0, 24),
        (at("18:00", 2), "unstaffed", None, None, None),
        (at("06:00", 3), "staffed", "A", 36, 24),
        (at("18:00", 3), "staffed", "B", 24, 36),
        (at("06:00", 4), "unstaffed", None, None, None),
    ]


def test_output_index_controls_for_night_shifts(spark, make_tables):
    """Both crews label 4,800 of 6,000 bottles by day and 2,400 by night. B works more nights."""
    bottles_by_time = {
        at(clock, offset): bottles
        for offset in range(3)
        for clock, bottles in (("07:00", 4800), ("19:00", 2400))
    }
    bottles_by_time[at("07:00", 3)] = 600
    data_dir = make_tables(
        plant_lines=make_plant_lines("8"),
        shift_calendar=DAY_NIGHT_PATTERN,
        crew_rota=make_rota(1, MONDAY, "AB", "AB", "BA", "--"),
        job_plan=[plan(1)],
        job_runs=[make_run(1, at("00:00"), at("00:00", 5))],
        line_hours=[snapshot(start + timedelta(hours=1)) for start in bottles_by_time],
        print_log=[make_label(*label_args) for label_args in bottles_by_time.items()],
    )
    columns = "staffing", "crew", "warehouse_bottles", "attainment", "output_index"
    assert sorted_records(performance.crew_performance(spark, data_dir), *columns) == [
        ("staffed", "A", 12_000, pytest.approx(2 / 3), pytest.approx(1)),
        ("staffed", "B", 9_600, pytest.approx(8 / 15), pytest.approx(1)),
        ("unstaffed", None, 600, pytest.approx(0.1), None),
    ]


def test_handover_requires_crew_change_and_prunes_old_partitions(spark, make_tables):
    year_long_job, daily_job = 1, 2
    data_dir = make_tables(
        plant_lines=make_plant_lines("8"),
        shift_calendar=DAY_NIGHT_PATTERN,
        crew_rota=make_rota(1, MONDAY, "AA", "B-"),
        job_runs=[
            make_run(year_long_job, at("09:00", -365), at("18:00", 21)),
            *(
                make_run(daily_job, at("17:00", offset), at("19:00", offset))
                for offset in range(25)
            ),
        ],
    )
    runs_df = reports.crew_handover_runs(
        spark, data_dir, first_date=day(20), as_of=at("18:00", 21)
    )
    assert count_scanned_partitions(runs_df, "job_runs") == {4 + 1}
    assert sorted_records(runs_df, "handed_over_at", "from_crew", "to_crew", "job") == [
        (at("06:00", 21), "A", "B", year_long_job),
        (at("18:00", 21), "B", None, daily_job),
    ]


@pytest.mark.parametrize(
    "change, fault",
    [
        ({"crew": "B"}, "two crews"),
        ({"cycle_days": 2}, "two lengths"),
        ({"cycle_day": 2}, "within the cycle"),
        ({"shift": None}, "within the cycle"),
        ({"valid_from": None}, "lacks"),
        ({"cycle_days": 0}, "lacks"),
    ],
)
def test_rejects_inconsistent_rota(spark, make_tables, change, fault):
    (row,) = make_rota(1, MONDAY, "A")
    with pytest.raises(CalendarError, match=fault):
        reports.crew_shifts(spark, make_tables(crew_rota=[row, row | change]))
