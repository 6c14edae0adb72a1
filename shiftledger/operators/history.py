"""Build each run's version history (SCD Type 2) from its initial record and its changes.

A *state* is a run's values, or its deletion, as given by its initial record or by a single change.
``from_change_id`` is null for the initial record, which precedes every change.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.numeric import integer_divide
from shiftledger.operators.changes import RUN_VALUE_COLUMNS
from shiftledger.operators.ordered import with_running_sums, with_previous
from shiftledger.operators.skew import build_hot_key_condition, get_max_task_rows
from shiftledger.sources.schemas import RUN_KEY

STATE_COLUMNS = [*RUN_KEY, *RUN_VALUE_COLUMNS, "is_deleted", "from_change_id"]
HISTORY_COLUMNS = [
    *RUN_KEY,
    "version_no",
    *RUN_VALUE_COLUMNS,
    "is_deleted",
    "from_change_id",
    "to_change_id",
]

_FIRST_BLOCK = -(2**63)


def get_initial_states(job_runs: DataFrame) -> DataFrame:
    """Return each run's initial state: its row with the greatest values, nulls sorting lowest."""
    return (
        job_runs.groupBy(*RUN_KEY)
        .agg(F.max(F.struct(*RUN_VALUE_COLUMNS)).alias("greatest"))
        .selectExpr(
            *RUN_KEY,
            "greatest.*",
            "false AS is_deleted",
            "bigint(NULL) AS from_change_id",
        )
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each change to the resulting run state. Deleted runs have null values."""
    is_deleted = F.col("op") == "delete"
    return changes.select(
        *RUN_KEY,
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in RUN_VALUE_COLUMNS),
        is_deleted.alias("is_deleted"),
        F.col("change_id").alias("from_change_id"),
    )


def number_versions(states: DataFrame) -> DataFrame:
    """Deduplicate states and set ``version_no`` and ``to_change_id`` on those that modify a run.

    No-op states are kept without a version number, because an older, late-arriving change can turn
    them into versions. Hot keys (runs with very many changes) are sorted in blocks of change ids.
    """
    is_hot_key = build_hot_key_condition(states, F.xxhash64(*RUN_KEY))
    block_size = get_max_task_rows(states.sparkSession)
    block = F.coalesce(
        integer_divide("from_change_id", block_size), F.lit(_FIRST_BLOCK)
    )
    order_by = ["is_change", "from_change_id"]
    distinct_states = (
        states.select(STATE_COLUMNS)
        .distinct()
        .withColumns(
            {
                "block": F.when(is_hot_key, block),
                "is_change": F.isnotnull("from_change_id"),
                "state": F.struct("is_deleted", *RUN_VALUE_COLUMNS),
            }
        )
    )
    has_changed = F.expr(
        "if(previous IS NULL, NOT is_deleted, state IS DISTINCT FROM previous)"
    )
    lagged_states = with_previous(distinct_states, RUN_KEY, order_by, "state")

    numbered_states = (
        with_running_sums(
            lagged_states.filter(has_changed),
            RUN_KEY,
            order_by,
            {"version_no": F.lit(1)},
        )
        .withColumn("age", -F.col("version_no"))
        .withColumn("block", F.when(is_hot_key, integer_divide("age", block_size)))
    )
    versions = with_previous(
        numbered_states, RUN_KEY, ["age"], "from_change_id"
    ).selectExpr(
        *STATE_COLUMNS, "int(version_no) AS version_no", "previous AS to_change_id"
    )
    noop_states = lagged_states.filter(~has_changed).select(STATE_COLUMNS)
    return versions.unionByName(noop_states, allowMissingColumns=True).select(
        HISTORY_COLUMNS
    )
