"""Helpers for building small input tables in tests."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shiftledger.sources.schemas import SCHEMAS

MONDAY = date(2024, 1, 8)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def at(time_of_day: str, day: int = 0) -> datetime:
    """Return the timestamp for a time such as ``08:30``, ``day`` days after ``MONDAY``."""
    return datetime.fromisoformat(f"{MONDAY + timedelta(days=day)} {time_of_day}")


def snapshot(stamp: datetime, line: str = "8", **counters) -> dict:
    """Build a snapshot row whose counters default to 0."""
    row = dict.fromkeys(SCHEMAS["line_hours"], 0)
    return {
        **row,
        "line": line,
        "hour": stamp.hour,
        "t_stamp": stamp,
        "is_24_7": False,
        **counters,
    }


def hourly_snapshots(
    start: datetime, hours: int, line: str = "8", **counters
) -> list[dict]:
    return [
        snapshot(start + timedelta(hours=i), line, **counters) for i in range(hours)
    ]


def make_run(
    job: int, start: datetime, finish: datetime | None, line: str = "8", **overrides
) -> dict:
    """Build a job run row that by default has no setup and is active for its full duration."""
    active_seconds = int((finish - start).total_seconds()) if finish else None
    row = {"job": job, "line": line, "start_time": start, "finish_time": finish}
    return {**row, "setup_time": 0, "active_time": active_seconds, **overrides}


def plan(
    job: int, run_rate: float = 600, pack_size: int = 10, duration: float = 1
) -> dict:
    return {
        "job": job,
        "run_rate": run_rate,
        "pack_size": pack_size,
        "duration": duration,
    }


def make_label(stamp: datetime, bottles: int | None, line: str = "8") -> dict:
    return {"line": line, "man_t_stamp": stamp, "erp_quantity": bottles}


def make_log_entry(**overrides) -> dict:
    """Build a time log row that defaults to line 8, shift 2 on ``MONDAY``."""
    return {"lineid": "L8", "transdate": MONDAY, "shiftid": "SHIFT-2", **overrides}


def make_plant_lines(*lines: str) -> list[dict]:
    """Build ``plant_lines`` rows for plant 1, with reporting starting on ``MONDAY``."""
    return [{"line": line, "plant_id": 1, "report_from": MONDAY} for line in lines]
