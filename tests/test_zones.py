"""Test that a UTC timestamp resolves to each plant's local time and shift."""

from datetime import date, datetime

import pytest

from shiftledger.plans import reports
from tests.compare import sorted_records
from tests.plant_settings import pattern
from tests.tables import MONDAY, at, hourly_snapshots, make_plant_lines, plan, make_run


def make_time_zone_tables(
    zones: list[str], *utc_timestamps: str
) -> dict[str, list[dict]]:
    """Build tables with one single-line plant per time zone, all with the same UTC clock readings."""
    plant_ids = range(len(zones))
    return {
        "plant_lines": [
            {"line": str(n), "plant_id": n, "report_from": MONDAY} for n in plant_ids
        ],
        "plant_zones": [{"plant_id": n, "zone": zones[n]} for n in plant_ids],
        "clock_readings": [
            {"plant_id": n, "now_utc": datetime.fromisoformat(timestamp)}
            for n in plant_ids
            for timestamp in utc_timestamps
        ],
    }


@pytest.mark.parametrize(
    "zone, now_utc, local, shift_hours, elapsed",
    [
        ("Europe/Athens", "2024-03-31 00:59:59.5", "2024-03-31 02:59:59.5", 7, 179),
        ("Europe/Athens", "2024-03-31 01:30", "2024-03-31 04:30", 7, 210),
        ("Europe/Athens", "2024-10-27 00:30", "2024-10-27 03:30", 9, 210),
        ("Europe/Athens", "2024-10-27 01:30", "2024-10-27 03:30", 9, 270),
        # In Havana, DST transitions skip or repeat the hour in which the first shift starts.
        ("America/Havana", "2024-03-10 05:10", "2024-03-10 01:10", 7, 10),
        ("America/Havana", "2024-11-03 05:10", "2024-11-03 00:10", 9, 70),
    ],
)
def test_shifts_across_dst_transitions(
    spark, make_tables, zone, now_utc, local, shift_hours, elapsed
):
    (row,) = reports.shift_progress_by_zone(
        spark, make_tables(**make_time_zone_tables([zone], now_utc))
    ).collect()
    assert (row.as_of, row.shift, row.hours) == (datetime.fromisoformat(local), 1, 0)
    assert (
        row.shift_end_utc - row.shift_start_utc
    ).total_seconds() == shift_hours * 3600
    assert row.elapsed_minutes == elapsed


def test_each_plant_is_reported_as_of_its_local_time(spark, make_tables):
    input_dir = make_tables(
        **make_time_zone_tables(
            ["Asia/Kathmandu", "America/Chicago", "Pacific/Auckland"],
            "2024-01-08 12:40",
        ),
        job_plan=[plan(0, 0), plan(1)],
        job_runs=[
            make_run(job, at("00:20"), None, line)
            for line in "012"
            for job in (1, int(line) % 2)
        ],
        line_hours=[
            row for line in "012" for row in hourly_snapshots(at("01:00"), 40, line)
        ],
    )
    progress = (
        reports.shift_progress_by_zone(spark, input_dir).orderBy("line").collect()
    )
    assert [(row.as_of, row.shift_date, row.shift, row.hours) for row in progress] == [
        (at("18:25"), MONDAY, 3, 2),
        (at("06:40"), MONDAY, 1, 6),
        (at("01:40", 1), date(2024, 1, 9), 1, 1),
    ]
    for row in progress:
        cells = [
            cell
            for cell in reports.shift_report_cells(
                spark, input_dir, row.as_of
            ).collect()
            if cell[:3] == (row.line, row.shift_date, row.shift)
            and cell.hour_end <= row.as_of
        ]
        for metric in ("scheduled_bottles", "off_time"):
            assert row[metric] == sum(cell[metric] for cell in cells)


def test_custom_night_shift_across_both_dst_transitions(spark, make_tables):
    spring_start = datetime(2024, 3, 30, 18)
    autumn_start = datetime(2024, 10, 26, 18)
    input_dir = make_tables(
        **make_time_zone_tables(
            ["Europe/Athens"],
            "2024-03-31 00:30",
            "2024-10-27 00:30",
            "2024-10-27 01:30",
        ),
        shift_calendar=pattern(0, None, "6", "18"),
        job_plan=[plan(1)],
        job_runs=[make_run(1, spring_start, None, "0")],
        line_hours=hourly_snapshots(spring_start, 13, "0"),
    )
    progress = (
        reports.plant_calendar_progress(spark, input_dir).orderBy("now_utc").collect()
    )
    assert [
        (row.shift_start, row.elapsed_minutes, row.scheduled_bottles)
        for row in progress
    ] == [
        (spring_start, 510, 8 * 6000),
        (autumn_start, 570, 0),
        (autumn_start, 630, 0),
    ]
    durations = [row.shift_end_utc - row.shift_start_utc for row in progress]
    assert [duration.total_seconds() / 3600 for duration in durations] == [11, 13, 13]


def test_plant_requires_exactly_one_time_zone(spark, make_tables):
    tables = {
        "plant_lines": make_plant_lines("8"),
        "clock_readings": [{"plant_id": 1, "now_utc": at("09:00")}],
    }
    assert (
        sorted_records(reports.shift_progress_by_zone(spark, make_tables(**tables)))
        == []
    )
    zones = [{"plant_id": 1, "zone": zone} for zone in ("UTC", "Europe/Athens")]
    with pytest.raises(Exception, match="plant 1 has more than one zone"):
        reports.shift_progress_by_zone(spark, make_tables(**tables, plant_zones=zones))
