"""Maintain each line's current status from the job run change data capture (CDC) feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.operators.changes import (
    changes_to_versions,
    filter_live_runs,
    newest_versions,
)
from shiftledger.operators.runs import is_off, scheduled_rate, with_plan
from shiftledger.operators.skew import build_lookup_table
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import RUN_KEY
from shiftledger.sources.workspace import checkpoint_dataframe
from shiftledger.streaming.live_table import LiveTable

_RUN_COLUMNS = ["line", "job", "start_time", "finish_time"]


def get_current_runs(job_runs_df: DataFrame, job_plan_df: DataFrame) -> DataFrame:
    """Return each line's latest run with its ``status`` and scheduled rate."""
    latest_df = (
        job_runs_df.groupBy("line")
        .agg(F.max(F.struct("start_time", "job", "finish_time")).alias("run"))
        .select("line", "run.*")
    )
    status = (
        F.when(F.isnotnull("finish_time"), "between_jobs")
        .when(is_off(), "off")
        .otherwise("running")
    )
    return with_plan(latest_df, job_plan_df).select(
        *_RUN_COLUMNS, status.alias("status"), scheduled_rate()
    )


def _apply_run_changes(runs_df: DataFrame, latest_versions_df: DataFrame) -> DataFrame:
    """Apply the latest version of each changed run as an upsert or delete."""
    unchanged_df = runs_df.join(
        build_lookup_table(latest_versions_df, RUN_KEY), RUN_KEY, "left_anti"
    )
    return unchanged_df.select(*_RUN_COLUMNS).union(
        filter_live_runs(latest_versions_df).select(*_RUN_COLUMNS)
    )


class LineStatus(LiveTable):
    """Maintain each line's current run. ``load_tables`` provides the initial runs and the plans.

    Changes are compared with the current run stored in ``board``. A line's history is scanned for
    the previous run only when its current run is deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, load_tables: Callable[[], PlantTables]
    ):
        super().__init__(spark, folder)
        self.versions = self._table("versions", day=F.to_date("start_time"))
        self.board = self._table("board")
        self._open_tables = load_tables

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not self.board.exists():
            tables = self._open_tables()
            self.board.overwrite(get_current_runs(tables.job_runs, tables.job_plan))
        return super().start(stream_df, trigger_interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return changes_to_versions(stream_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.board.has_batch(batch_id):
            return
        batch_df = checkpoint_dataframe(newest_versions(batch_df))
        partitions = self.versions.partitions_of(batch_df)
        self.versions.merge(batch_df, newest_versions, partitions, batch_id)

        tables = self._open_tables()
        affected_lines_df = build_lookup_table(batch_df, ["line"])
        changed_df = self.versions.read(partitions).join(
            build_lookup_table(batch_df, RUN_KEY), RUN_KEY, "left_semi"
        )
        stored_df = self.board.read().join(affected_lines_df, "line", "left_semi")
        candidates_df = _apply_run_changes(stored_df, changed_df)

        rescan_lines_df = stored_df.join(
            changed_df.filter("is_deleted"), RUN_KEY, "left_semi"
        ).select("line")
        if not rescan_lines_df.isEmpty():
            rescan_lines_df = checkpoint_dataframe(rescan_lines_df)
            runs_df = tables.job_runs.join(rescan_lines_df, "line", "left_semi")
            versions_df = self.versions.read().join(
                rescan_lines_df, "line", "left_semi"
            )
            candidates_df = candidates_df.union(
                _apply_run_changes(runs_df, versions_df)
            )

        current_df = get_current_runs(candidates_df, tables.job_plan)
        self.board.upsert(
            current_df, affected_lines_df, self.board.partitions(), batch_id
        )

    def read(self) -> DataFrame:
        return self.board.read()
