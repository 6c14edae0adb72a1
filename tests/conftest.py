import os
import shutil
from pathlib import Path

import pytest

from shiftledger.plans.catalog import QUERIES
from shiftledger.session import build_session
from tests.compare import sorted_records
from tests.messy import generate_messy_rows
from tests.plant_settings import make_settings_rows
from tests.site import StreamHarness
from tests.tables import read_rows, write_tables

# On a local disk, Spark's default checkpoint file manager spawns subprocesses for every file.
CHECKPOINT_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.streaming.checkpointFileManagerClass": CHECKPOINT_WRITER,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    """Provide five weeks of data for sixteen lines, with synthetic calendars, requests and zones."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    source_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
    target_dir = tmp_path_factory.mktemp("sample")
    base_tables = ("plant_lines", "repair_requests", "report_runs")
    synthetic_rows = make_settings_rows(
        {table: read_rows(source_dir, table) for table in base_tables}
    )
    write_tables(target_dir, **synthetic_rows)
    for file in source_dir.glob("*.parquet"):
        shutil.copyfile(file, target_dir / file.name)
    return str(target_dir)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Provide small tables consisting almost entirely of edge cases, nulls and duplicates."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_rows(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a function that writes rows to a new input directory, leaving other tables empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def ask(spark, make_tables):
    """Return a function that runs a named query on the given rows and returns sorted tuples."""
    return lambda name, **rows: sorted_records(
        QUERIES[name](spark, make_tables(**rows))
    )


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that gets a DataFrame's physical plan with auto-broadcast disabled."""
    settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain
