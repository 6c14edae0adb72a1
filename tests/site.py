"""Test harness that feeds input files to a streaming query."""

import os
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq

from shiftledger.sources.schemas import SCHEMAS
from tests.tables import arrow_table


class StreamHarness:
    """Manage append-only Parquet input tables and an output directory for one streaming query."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.input = str(folder / "input")
        self.output = str(folder / "output")
        self.deliver(**dict.fromkeys(SCHEMAS, []))

    def deliver(
        self, written_utc: datetime | None = None, **rows_by_table: list[dict]
    ) -> None:
        for table, new_rows in rows_by_table.items():
            table_dir = Path(self.input, f"{table}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            file_path = table_dir / f"{uuid.uuid4().hex}.parquet"
            pq.write_table(arrow_table(table, new_rows), file_path)
            if written_utc:
                os.utime(
                    file_path,
                    (written_utc.replace(tzinfo=timezone.utc).timestamp(),) * 2,
                )

    def catch_up(self, query, **rows_by_table: list[dict]):
        self.deliver(**rows_by_table)
        return query(self.spark, self.input, self.output)
