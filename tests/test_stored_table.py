"""Check that StoredTable commits are atomic and leave unaffected partitions untouched."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shiftledger.sources.stored_table import StoredTable
from tests.compare import sorted_records


@pytest.fixture
def rows(spark):
    def make_df(*values):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(map(str, values))} AS t(part, key, amount)"
        )

    return make_df


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = StoredTable(
        spark, str(tmp_path / "a table"), {"part": F.col("part")}
    )
    stored_table.overwrite(rows((1, "a", 10), (1, "b", 20), (2, "c", 30)))
    return stored_table


def test_upsert_rewrites_only_affected_partitions(table, rows):
    untouched_files = table.read({("2",)}).inputFiles()
    snapshot_df = table.read()
    table.upsert(rows((1, "a", 11)), rows((1, "a", 0)).select("key"), {("1",)})
    assert sorted_records(table.read()) == [(1, "a", 11), (1, "b", 20), (2, "c", 30)]
    assert table.read({("2",)}).inputFiles() == untouched_files
    assert sorted_records(snapshot_df, "amount") == [(10,), (20,), (30,)]


def test_replace_with_no_rows_drops_partition(table, rows):
    table.replace({("1",)}, rows((1, "a", 0)).limit(0))
    assert table.partitions() == {("2",)}
    assert sorted_records(table.read({("1",)})) == []


def test_failed_write_leaves_table_unchanged(spark, tmp_path, table):
    fail_on_last_row = F.expr("if(amount = 30, raise_error('disk full'), 0)")
    with pytest.raises(PySparkException, match="disk full"):
        table.overwrite(table.read().withColumn("amount", fail_on_last_row))
    reader = StoredTable(spark, str(tmp_path / "a table"))
    assert sorted_records(reader.read(), "amount") == [(10,), (20,), (30,)]


def test_merge_is_idempotent_for_replayed_batches(table, rows):
    def sum_amounts(df):
        return df.groupBy("part", "key").agg(
            F.sum("amount").cast("int").alias("amount")
        )

    for batch_id in (0, 0, 1, 0):
        table.merge(rows((2, "c", 1), (3, "d", 5)), sum_amounts, batch_id=batch_id)
    assert sorted_records(table.read(), "key", "amount") == [
        ("a", 10),
        ("b", 20),
        ("c", 32),
        ("d", 10),
    ]


def test_reader_sees_latest_commit(spark, tmp_path, table, rows):
    reader = StoredTable(spark, str(tmp_path / "a table"))
    assert reader.read().count() == 3
    for amount in range(6):
        table.replace({("1",)}, rows((1, "a", amount)))
    assert sorted_records(reader.read()) == [(1, "a", 5), (2, "c", 30)]

    active_dirs = {Path(path).parts[-3:-1] for path in reader.read().inputFiles()}
    superseded_dirs = {Path(path).parts[-2:] for path in reader.superseded_folders()}
    assert (
        len(superseded_dirs) == 6
        and len(active_dirs) == 2
        and not superseded_dirs & active_dirs
    )


def test_rejects_writer_with_different_partitioning(spark, tmp_path, table, rows):
    with pytest.raises(ValueError, match="divided by"):
        StoredTable(spark, str(tmp_path / "a table")).append(rows((3, "d", 5)))


def test_conflicting_write_fails_and_preserves_concurrent_commit(
    spark, tmp_path, table, rows, monkeypatch
):
    slow_writer = StoredTable(spark, str(tmp_path / "a table"), {"part": F.col("part")})
    original_write = slow_writer._write

    def write_after_concurrent_commit(*args):
        table.append(rows((3, "d", 40)))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(rows((4, "e", 50)))
    assert sorted_records(slow_writer.read(), "amount") == [(10,), (20,), (30,), (40,)]


def test_reading_nonexistent_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_empty_append_creates_no_directory(tmp_path, table, rows):
    paths_before = sorted((tmp_path / "a table").rglob("*"))
    assert table.append(rows((1, "a", 0)).limit(0)).isEmpty()
    assert sorted((tmp_path / "a table").rglob("*")) == paths_before


def test_repeated_appends_are_compacted(table, rows):
    for amount in range(10):
        assert sorted_records(table.append(rows((2, "n", amount)))) == [
            (2, "n", amount)
        ]
    assert table.read().count() == 13
    assert len({Path(path).parent for path in table.read({("2",)}).inputFiles()}) == 3


def test_accumulate_is_idempotent_and_compacts_periodically(table, rows):
    def sum_amounts(df):
        return df.groupBy("part", "key").agg(
            F.sum("amount").cast("int").alias("amount")
        )

    for batch_id in sorted(2 * list(range(10))):
        table.accumulate(rows((1, "a", 1)), sum_amounts, batch_id)
    assert sorted_records(sum_amounts(table.read())) == [
        (1, "a", 20),
        (1, "b", 20),
        (2, "c", 30),
    ]
    assert len(table.read().inputFiles()) == 3
