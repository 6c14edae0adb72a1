"""Declared schemas of the input tables and key columns of the results."""

from pyspark.sql import DataFrame

OFF_JOB_ID = 0  # sentinel job ID indicating that the line is off
MAX_OPEN_RUN_HOURS = 60  # assumed duration of a run that was never closed
LOG_LINE_PREFIX = "L"  # the time log records line 8 as L8
ORDER_PREFIX = "WO"  # the time log records the work order for job 8 as WO8

HOUR_KEY = ["line", "hour_end"]
SHIFT_KEY = ["line", "shift_date", "shift"]
MESSAGE_KEY = ["plant_id", "shift_date", "shift"]
RUN_KEY = ["job", "line", "start_time"]

# Partition column of date-partitioned tables, and the column it is derived from in each table.
DATA_DATE = "data_date"
DATE_SOURCE_COLUMNS = {
    "line_hours": "t_stamp",
    "job_runs": "start_time",
    "print_log": "man_t_stamp",
    "time_log": "transdate",
}

# Bucketed copies of the snapshots and labels store the end of the hour each row is assigned to.
FILED_HOUR = "filed_hour_end"

# Machine stop causes: fault, infeed, miscellaneous, outfeed, safety and user.
STOP_CAUSES = ("fltstp", "infstp", "miscstp", "outstp", "safstp", "usrstp")

# Free-text fields of a log entry, in display order.
COMMENT_FIELDS = (
    "problemdescription",
    "problemdetails",
    "actiondescription",
    "maintenancename",
)

_JOB_RUNS_SCHEMA = {
    "job": "bigint",
    "line": "string",
    "start_time": "timestamp_ntz",
    "finish_time": "timestamp_ntz",
    "setup_time": "int",
    "active_time": "bigint",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "line_hours": {
        "line": "string",
        "hour": "int",
        "t_stamp": "timestamp_ntz",
        "sch_rate": "double",
        "time_runout": "bigint",
        "is_24_7": "boolean",
        # Hourly machine counters, and timers in seconds.
        "cnt": "bigint",
        "cnt_fltstp": "bigint",
        "cnt_infstp": "bigint",
        "cnt_miscstp": "bigint",
        "cnt_outstp": "bigint",
        "cnt_rej": "bigint",
        "cnt_run": "bigint",
        "cnt_safstp": "bigint",
        "cnt_stp": "bigint",
        "cnt_usrstp": "bigint",
        "time_ava": "bigint",
        "time_break": "bigint",
        "time_fltstp": "bigint",
        "time_infstp": "bigint",
        "time_miscstp": "bigint",
        "time_outstp": "bigint",
        "time_prdrun": "bigint",
        "time_run": "bigint",
        "time_safstp": "bigint",
        "time_setup": "bigint",
        "time_stp": "bigint",
        "time_usrstp": "bigint",
    },
    "job_runs": _JOB_RUNS_SCHEMA,
    "job_plan": {
        "job": "bigint",
        "run_rate": "double",
        "pack_size": "int",
        "duration": "double",
    },
    "print_log": {
        "line": "string",
        "man_t_stamp": "timestamp_ntz",
        "erp_quantity": "bigint",
    },
    "time_log": {
        "prodid": "string",
        "description": "string",
        "hours": "double",
        "starttime": "int",
        "endtime": "int",
        **dict.fromkeys(COMMENT_FIELDS, "string"),
        "lineid": "string",
        "transdate": "date",
        "shiftid": "string",
    },
    "job_run_changes": {"change_id": "bigint", "op": "string", **_JOB_RUNS_SCHEMA},
    "repair_requests": {
        "line": "string",
        "hour": "int",
        "requested_at": "timestamp_ntz",
        "sch_rate": "double",
        "time_runout": "bigint",
        "is_24_7": "boolean",
    },
    "report_runs": {"plant_id": "bigint", "run_time": "timestamp_ntz"},
    "plants": {
        "plant_id": "bigint",
        "recipients": "array<string>",
        "page_url": "string",
        "contact": "string",
    },
    "plant_lines": {"line": "string", "plant_id": "bigint", "report_from": "date"},
    "shift_calendar": {
        "plant_id": "bigint",
        "valid_from": "timestamp_ntz",
        "shift": "int",
        "start_hour": "int",
        "break_no": "int",
        "break_start_minute": "int",
        "break_minutes": "int",
    },
    "crew_rota": {
        "plant_id": "bigint",
        "valid_from": "date",
        "cycle_days": "int",
        "cycle_day": "int",
        "shift": "int",
        "crew": "string",
    },
    "report_requests": {
        "line": "string",
        "range_start": "timestamp_ntz",
        "range_end": "timestamp_ntz",
    },
    "plant_zones": {"plant_id": "bigint", "zone": "string"},
    "clock_readings": {"plant_id": "bigint", "now_utc": "timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a declared column of an input table is missing or has the wrong type."""


def schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the declared schema and return it. Extra columns are allowed.

    Passing the schema to a file reader instead would silently fill a missing column with nulls.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        (
            f"{name} is {actual_types[name]}, expected {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in SCHEMAS[table].items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df
