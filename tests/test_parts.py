"""Tests for splitting reports into numbered, size-limited parts."""

import random
from datetime import date
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftledger.operators.messages import build_report_parts
from shiftledger.operators.packing import pack_texts
from shiftledger.plans import reports
from shiftledger.sources.stored_table import StoredTable
from tests.compare import sorted_records, run_sql
from tests.interrupt import stopped_before_commit
from tests.plain_parts import pack_sequentially, render_row_html
from tests.shuffles import shuffle_partition_sizes


@pytest.mark.parametrize(
    "max_bytes, ranges", [(4, 5), (30, 1), (30, 40), (700, 40), (10**6, 7)]
)
def test_packing_is_independent_of_partition_and_batch_boundaries(
    spark, settings, max_bytes, ranges
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"})
    rng = random.Random(max_bytes)

    def generate_text() -> str | None:
        length = rng.choice([0, 1, 1, 3, 8, 8, 15, 70, None])
        return (
            length
            and "".join(rng.choices("ab<é第😀", k=length))
            or rng.choice(["", None])
        )

    group_sizes = {None: 3, 1: 1, 2: 600, 3: 2, 4: 30, 5: 1}
    groups = {
        group: [(row, generate_text()) for row in range(size)]
        for group, size in group_sizes.items()
    }
    rows = [
        dict(g=group, row=row, text=text)
        for group in groups
        for row, text in groups[group]
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rng.sample(rows, len(rows))))
    packed_df = pack_texts(df, ["g"], ["row"], max_bytes, ranges)
    actual_df = packed_df.selectExpr(
        "g", "part_no", "first.row AS a", "last.row AS b", "text"
    )
    assert sorted_records(actual_df) == [
        (group, part_no, *part)
        for group in groups
        for part_no, part in enumerate(pack_sequentially(groups[group], max_bytes), 1)
    ]


def test_skewed_group_is_packed_across_multiple_tasks(spark):
    df = spark.range(60_000).selectExpr("1 AS plant", "id", "repeat('x', 100) AS text")
    packed_df = pack_texts(df, ["plant"], ["id"], 1050, ranges=8)
    assert len(packed_df.inputFiles()) == 8
    stats_df = packed_df.agg(
        F.count_distinct("part_no"), F.max("part_no"), F.min(F.length("text"))
    )
    assert sorted_records(stats_df) == [(6000, 6000, 1000)]


def test_rejects_max_bytes_below_largest_utf8_character(spark):
    with pytest.raises(ValueError):
        pack_texts(spark.range(1), [], ["id"], 3)


@pytest.mark.parametrize(
    "folder, max_bytes", [("messy_dir", 300), ("sample_dir", 8192)]
)
def test_report_parts_match_sequential_reference(spark, request, folder, max_bytes):
    data_dir = request.getfixturevalue(folder)
    plant_by_line = dict(
        sorted_records(run_sql("report_scope", data_dir), "line", "plant_id")
    )
    headers = {
        row[:3]: row[3:5]
        for row in sorted_records(run_sql("message_headers", data_dir))
    }
    sections = sorted(
        ((plant_by_line[line], day, shift), line, *rest)
        for line, day, shift, *rest in sorted_records(
            run_sql("shift_report_sections", data_dir)
        )
    )
    expected = []
    for key, rows in groupby(
        (row for row in sections if row[0] in headers), lambda row: row[0]
    ):
        texts = [(line, render_row_html(line, cells)) for _, line, _, _, cells in rows]
        parts, (recipients, subject) = pack_sequentially(texts, max_bytes), headers[key]
        for part_no, (first_line, last_line, body) in enumerate(parts, 1):
            header = (
                part_no,
                len(parts),
                recipients,
                f"{subject} ({part_no}/{len(parts)})",
            )
            expected.append(
                (*key, *header, first_line, last_line, len(body.encode()), body)
            )
    assert (
        sorted_records(reports.shift_report_parts(spark, data_dir, max_bytes=max_bytes))
        == expected
    )


def test_republishing_overwrites_all_parts_of_selected_report_only(
    spark, messy_dir, tmp_path
):
    def publish(**options):
        return sorted_records(
            reports.shift_report_parts(spark, messy_dir, str(tmp_path), **options)
        )

    parts_table = StoredTable(spark, tmp_path / "parts")
    day = date(2024, 1, 29)
    original_parts = publish(max_bytes=500, first_date=day)
    republish_options = dict(
        max_bytes=10**6, first_date=day, last_date=day, shift=2, plant_ids=[1]
    )
    with stopped_before_commit("parts", 2):
        publish(**republish_options)
    assert sorted_records(parts_table.read()) == original_parts

    (merged_part,) = publish(**republish_options)
    assert merged_part[-1] == "".join(
        part[-1] for part in original_parts if part[:3] == (1, day, 2)
    )
    unaffected_parts = [part for part in original_parts if part[:3] != (1, day, 2)]
    assert [
        part for part in sorted_records(parts_table.read()) if part != merged_part
    ] == unaffected_parts


@pytest.mark.parametrize("max_bytes", [12, 200])
def test_packing_arrays_matches_packing_exploded_texts(spark, settings, max_bytes):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(max_bytes)
    arrays = [
        rng.choices([None, "", "a", "bé第", "😀x" * 9], k=rng.randrange(5))
        for _ in range(99)
    ]
    rows = [dict(g=1, row=row, text=texts) for row, texts in enumerate(arrays)]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    packed_df = pack_texts(df, ["g"], ["row"], max_bytes, ranges=5)
    exploded = [(row, text) for row, texts in enumerate(arrays) for text in texts]
    assert sorted_records(
        packed_df.selectExpr("part_no", "first.row AS a", "last.row AS b", "text")
    ) == [
        (part_no, *part)
        for part_no, part in enumerate(pack_sequentially(exploded, max_bytes), 1)
    ]


def test_packing_evaluates_input_only_once(spark):
    df = spark.range(500).selectExpr("1 AS g", "id", "'x' AS text")
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    packed_df = pack_texts(
        df.mapInArrow(count_rows, df.schema), ["g"], ["id"], 100, ranges=4
    )
    assert sorted_records(packed_df, "text") == 5 * [("x" * 100,)]
    assert rows_evaluated.value == 500


def make_three_part_reports(
    spark, count: int, plant_ids: list[int | None], shift_expr: str = "id div 3"
):
    rows_df = spark.range(3 * count).selectExpr(
        "1L AS plant_id",
        "DATE'2024-01-08' AS shift_date",
        f"int({shift_expr}) AS shift",
        "'8' AS line",
        "1 AS section_no",
        "id AS row_no",
        "'text' AS text",
    )
    plant_rows = [(plant_id, []) for plant_id in plant_ids]
    plants_df = spark.createDataFrame(
        plant_rows, "plant_id long, recipients array<string>"
    )
    return build_report_parts(rows_df, F.broadcast(plants_df), max_bytes=4)


def test_counts_parts_without_recomputing_or_shuffling_them(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    parts_df = make_three_part_reports(spark, 1000, [1])
    assert parts_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 3
    assert sum(map(sum, shuffle_partition_sizes(parts_df))) < 100
    assert sorted_records(parts_df.groupBy("parts").count()) == [(3, 3000)]


@pytest.mark.parametrize("batch_rows, broadcast_rows", [(2, 0), (7, 1000)])
def test_counts_parts_across_batches_with_null_keys_and_duplicate_plants(
    spark, settings, monkeypatch, batch_rows, broadcast_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    monkeypatch.setattr("shiftledger.operators.skew.BROADCAST_ROWS", broadcast_rows)
    parts_df = make_three_part_reports(spark, 40, [1, 1, None], "nullif(id div 3, 0)")
    assert sorted_records(parts_df, "shift", "part_no", "parts") == [
        (shift, part_no, 3) for shift in range(1, 40) for part_no in (1, 1, 2, 2, 3, 3)
    ]


def test_empty_input_returns_no_parts(spark):
    assert make_three_part_reports(spark, 0, [1]).isEmpty()
