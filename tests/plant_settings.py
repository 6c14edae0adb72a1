"""Synthetic calendars, rotas, requests, time zones and clock readings to match other test tables."""

from datetime import date, datetime, timedelta

ZONES = [
    "America/New_York",
    "Asia/Kathmandu",
    "Australia/Lord_Howe",
    "America/Santiago",
]


def pattern(
    plant_id: int, valid_from: datetime | None, *shift_specs: str
) -> list[dict]:
    """Calendar rows from shifts such as ``"18 23:45+30 29:50+20"``: a start hour, then breaks."""
    rows = []
    for shift, shift_spec in enumerate(shift_specs, 1):
        start_hour, *breaks = shift_spec.split()
        row = dict(
            plant_id=plant_id,
            valid_from=valid_from,
            shift=shift,
            start_hour=int(start_hour),
        )
        rows += [] if breaks else [row]
        for break_no, break_spec in enumerate(breaks, 1):
            hour, minute, duration = map(int, break_spec.replace("+", ":").split(":"))
            timing = dict(break_start_minute=60 * hour + minute, break_minutes=duration)
            rows.append(dict(row, break_no=break_no, **timing))
    return rows


def make_rota(plant_id: int, valid_from: date, *days: str) -> list[dict]:
    """Build rota rows from cycle days like ``"AB-"`` (one crew per shift, or a dash for none)."""
    cycle = dict(plant_id=plant_id, valid_from=valid_from, cycle_days=len(days))
    return [
        dict(
            cycle, cycle_day=cycle_day, shift=shift, crew=None if crew == "-" else crew
        )
        for cycle_day, crews in enumerate(days, 1)
        for shift, crew in enumerate(crews, 1)
    ]


def make_request(
    line: str | None, start: datetime | None, end: datetime | None
) -> dict:
    return {"line": line, "range_start": start, "range_end": end}


def make_settings_rows(rows: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Build the five settings tables from ``plant_lines``, ``repair_requests`` and ``report_runs``."""
    first_plant, *other_plants = plants = sorted(
        {row["plant_id"] for row in rows["plant_lines"]}
    )
    twelve_hour_shifts = "6 9:00+15 12:00+30 12:20+20", "18 23:45+30 29:50+20 24:00+0"
    calendar = [
        *pattern(first_plant, datetime(2024, 1, 22, 6), *twelve_hour_shifts),
        *pattern(
            first_plant,
            datetime(2024, 1, 29, 3),
            "22 26:30+45 22:10+5",
            "7",
            "13 13:00+60",
        ),
        *(
            row
            for plant in other_plants[:1]
            for row in 2 * pattern(plant, None, "5 10:20+10 27:00+30")
        ),
    ]
    durations = [
        timedelta(hours=hours) for hours in (-3, 0, 0.5, 1, 8.25, 50, 24 * 400)
    ]
    requests = [
        make_request(
            row["line"], row["requested_at"] - durations[i % 7], row["requested_at"]
        )
        for i, row in enumerate(rows["repair_requests"])
    ]
    full_range = datetime.min, datetime.max
    return {
        "shift_calendar": calendar,
        "crew_rota": [
            *make_rota(
                first_plant, date(2024, 1, 3), "ABC", "ABC", "CAB", "BBA", "-A-"
            ),
            *make_rota(first_plant, date(2024, 1, 26), "-"),
            *make_rota(first_plant, date(2024, 1, 27), "ABC", "BA"),
            *(
                row
                for plant in other_plants[:2]
                for row in 2 * make_rota(plant, date(2023, 1, 1), "AB", "BA")
            ),
        ],
        "report_requests": [
            *requests,
            make_request("8", *full_range),
            make_request(None, *full_range),
            make_request("8", None, None),
        ],
        "plant_zones": [
            {"plant_id": plant, "zone": ZONES[plant % 4]} for plant in 2 * plants
        ],
        "clock_readings": [
            {**row, "now_utc": row["run_time"]} for row in rows["report_runs"]
        ],
    }
