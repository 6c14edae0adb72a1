"""Generate random input tables with many edge cases concentrated in a few days.

All names, addresses and comments, including malformed and malicious ones, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from shiftledger.functions.text import EVENT_BASE_URL
from shiftledger.sources.schemas import COMMENT_FIELDS, SCHEMAS
from tests.plant_settings import make_settings_rows

_LINES = ["8", "8", "8", "1", "08", "9 ", "", "<é>8"]

# The start of daylight saving time in New York, and the days around two week boundaries.
_DAYS = [
    date(2023, 3, 12),
    *(date(2024, 1, day) for day in (21, 22, 25, 28, 29, 30, 30, 31)),
]

_DESCRIPTIONS = [
    "Packer jam",
    " packer JAM ",
    "Changeover",
    "Étiquette",
    "ÉTIQUETTE",
    "a<b",
    " ",
    "\t",
]
_PHRASES = [
    "Jam. ",
    "jam.",
    "<b>x</b> & \"y\" 'z'",
    "第9号 ⚠️",
    "$1 \\",
    "\n",
    "",
    "7",
    "😀",
    "￮",
]


class _RandomGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.06):
        return None if self.random() < null_probability else value

    def stamp(self) -> datetime:
        """Return a random timestamp, usually at or near an hour or break boundary."""
        minutes = self.choice([0, 0, 10, 20, 30, 30, 50, self.randrange(60)])
        seconds = self.choice([0, 0, 0, -1, -0.25, 0.5, 1, 59, 60, 60.5])
        day = datetime.fromordinal(self.choice(_DAYS).toordinal())
        return day + timedelta(
            hours=self.randrange(24), minutes=minutes, seconds=seconds
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))


def _random_snapshot(rng: _RandomGenerator) -> dict:
    timestamp = rng.stamp()
    values = [0, 0, 0, 30, 90, 251, 600, 1200, 2400, 3600, -30]
    row = {name: rng.maybe(rng.choice(values), 0.03) for name in SCHEMAS["line_hours"]}
    row.update(
        cnt=rng.maybe(rng.randrange(-200, 9000)),
        sch_rate=rng.maybe(rng.choice([0, 99.9])),
    )
    if rng.random() < 0.1:
        row = dict.fromkeys(row, 0)
    elif timestamp.day == 29:
        row.update(
            cnt=5000, time_stp=rng.maybe(60), time_fltstp=rng.choice([600, 1500])
        )
    row.update(line=rng.choice(_LINES), hour=timestamp.hour, t_stamp=timestamp)
    return {**row, "is_24_7": rng.maybe(rng.random() < 0.8, 0.3)}


def _random_run_values(rng: _RandomGenerator, start: datetime) -> dict:
    seconds = rng.choice(
        [-7200, -30, 0, 0.25, 20, 300, 600, 1800, 3600, 9000.5, 30000, 250000]
    )
    return {
        "finish_time": rng.maybe(start + timedelta(seconds=seconds), 0.04),
        "setup_time": rng.maybe(rng.choice([-20, 0, 5, 10, 20, 30, 45, 180, 1600])),
        "active_time": rng.maybe(rng.choice([0, 59, 60, 3600, 3601, int(seconds)])),
    }


def _random_run(rng: _RandomGenerator) -> dict:
    start = rng.stamp()
    job = rng.choice([0, *rng.choices(range(1, 30), k=4)])
    return {
        "job": job,
        "line": rng.choice(_LINES),
        "start_time": start,
        **_random_run_values(rng, start),
    }


def _random_plan(rng: _RandomGenerator, job: int) -> dict:
    return {
        "job": job,
        "run_rate": rng.maybe(rng.choice([0, 100.1, 600, 737.5, 905])),
        "pack_size": rng.maybe(rng.choice([0, 6, 6, 12, 12, 24])),
        "duration": rng.maybe(rng.choice([0, 0.25, 0.5, 2])),
    }


def _random_comment(rng: _RandomGenerator) -> str:
    links = [
        EVENT_BASE_URL + digits
        for digits in (f"{rng.randrange(900)} ", "007", "", "9" * 18, "1" * 19)
    ]
    return "".join(rng.choices(_PHRASES + links, k=rng.randrange(3)))


def _random_log_entry(rng: _RandomGenerator) -> dict:
    start = rng.choice([0, 3600, 9000, 43200, 86399, rng.randrange(86400)])
    row = {
        "prodid": rng.choice(["WO1", "wo1", "", "<2>"]),
        "description": rng.choice(_DESCRIPTIONS),
        "hours": rng.choice([-0.125, 0, 0.004, 0.125, 0.33, 2]),
        "starttime": start,
        "endtime": rng.choice(
            [start, start + 900, start + 40000, (start + 40000) % 86400, -90000]
        ),
        "lineid": rng.choice("LLLLLLLLl") + rng.choice(_LINES),
        "transdate": rng.choice(_DAYS),
        "shiftid": rng.choice([*3 * ["SHIFT-1", "SHIFT-2", "SHIFT-3"], "Shift-2"]),
    }
    comments = {name: rng.maybe(_random_comment(rng), 0.4) for name in COMMENT_FIELDS}
    return {**{name: rng.maybe(value) for name, value in row.items()}, **comments}


def _random_hold(rng: _RandomGenerator) -> dict:
    return {
        **_random_log_entry(rng),
        "description": rng.choice(["Quality hold", " QUALITY HOLD "]),
    }


def _random_label(rng: _RandomGenerator) -> dict:
    return {
        "line": rng.maybe(rng.choice([*_LINES, "TEST"])),
        "man_t_stamp": rng.maybe(rng.stamp()),
        "erp_quantity": rng.maybe(rng.choice([-900, 0, 450, 900, 900, 1800])),
    }


def _random_change(rng: _RandomGenerator, change_id: int, runs: list[dict]) -> dict:
    target = rng.choice(runs)
    op = rng.choice(["insert", "update", "delete", "delete", "DELETE"])
    return {
        **target,
        **_random_run_values(rng, target["start_time"]),
        "change_id": change_id,
        "op": op,
    }


def _random_request(rng: _RandomGenerator) -> dict:
    return {
        "line": rng.choice(_LINES[2:5]),
        "hour": rng.maybe(rng.choice([-1, 0, 2, 9, 23, 24])),
        "requested_at": rng.stamp().replace(hour=5, second=0, microsecond=0),
        "sch_rate": rng.maybe(rng.choice([-1, 0, 80.5]), 0.3),
        "time_runout": rng.maybe(rng.choice([0, 300]), 0.3),
        "is_24_7": rng.maybe(rng.random() < 0.5, 0.3),
    }


def generate_messy_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table. An odd seed omits the off job (job 0) from ``job_plan``."""
    rng = _RandomGenerator(seed)
    runs = [_random_run(rng) for _ in range(150)]
    runs += [{**run, "job": rng.randrange(30)} for run in rng.sample(runs, 12)]
    latest_runs = sorted(runs, key=lambda run: run["start_time"])[-25:]
    change_targets = (
        latest_runs + rng.sample(runs, 10) + [_random_run(rng) for _ in range(10)]
    )
    report_runs = [
        {"plant_id": rng.randrange(1, 5), "run_time": rng.stamp()} for _ in range(150)
    ]
    base_tables = {
        "line_hours": [_random_snapshot(rng) for _ in range(1500)],
        "job_runs": runs
        + [{**run, "finish_time": None} for run in rng.sample(runs, 4)],
        "print_log": [_random_label(rng) for _ in range(2500)],
        "time_log": [_random_log_entry(rng) for _ in range(500)],
        "job_run_changes": [
            _random_change(rng, change_id, change_targets) for change_id in range(90)
        ],
        "repair_requests": [_random_request(rng) for _ in range(250)],
        "report_runs": report_runs,
    }
    tables = {table: rng.with_repeats(rows) for table, rows in base_tables.items()}
    tables["job_plan"] = [_random_plan(rng, job) for job in range(seed % 2, 27)]
    tables["time_log"] += rng.with_repeats([_random_hold(rng) for _ in range(40)])
    tables |= {
        "plants": [
            {
                "plant_id": 1,
                "recipients": ["a@example.invalid"] * 2,
                "page_url": "/?a=1&b=2",
            },
            {"plant_id": 2, "recipients": None, "contact": "<help>@example.invalid"},
            {"plant_id": 4, "recipients": []},
        ],
        "plant_lines": [
            {"line": "8", "plant_id": 1, "report_from": date(2024, 1, 25)},
            {"line": "<é>8", "plant_id": 1, "report_from": date(2024, 1, 27)},
            {"line": "silent", "plant_id": 1, "report_from": date(2024, 1, 30)},
            {"line": "1", "plant_id": 2, "report_from": date(2024, 1, 26)},
            {"line": "", "plant_id": 2, "report_from": date(2024, 2, 2)},
            {"line": "9 ", "plant_id": 3, "report_from": date(2024, 1, 28)},
        ],
    }
    return tables | make_settings_rows(tables)
