import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftledger.llm import queries
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    row_multiset,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    benchmark_text = max(
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    )
    clean_rows = [(n, random_text(rng, 150)) for n in range(10, 40)]
    # The insults and the email address are synthetic test data.
    dirty_rows = [
        (1, f"{random_text(rng, 20)} you stupid idiot, worthless pathetic trash"),
        (50, clean_rows[0][1]),
        (51, apply_random_edits(rng, clean_rows[1][1], 1)),
        (2, f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}"),
        (3, "write to kim@post.example please"),
    ]
    edge_cases = edge_case_rows(rng)
    docs_df = make_documents(spark, clean_rows + dirty_rows + edge_cases).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    removed_ids = {
        "toxicity": [1],
        "near_duplicates": [50, 51, 9004],
        "decontamination": [2],
    }
    removed_ids |= {"pii": [], "mixing": [9001, 9002, 9003, None]}

    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs_df.dtypes
        assert row_multiset(docs_df, "doc_id") - row_multiset(output_df, "doc_id") == {
            (n,): 1 for n in removed_ids[name]
        }
        docs_df = output_df
    assert row_multiset(docs_df.filter("doc_id = 3"), "text", "n_chars") == {
        ("write to [EMAIL] please", 23): 1
    }
    assert row_multiset(
        docs_df.filter("doc_id BETWEEN 10 AND 39"), "doc_id", "text"
    ) == dict.fromkeys(clean_rows, 1)
    assert row_multiset(docs_df, *COLLIDING_COLUMNS).keys() == {
        ("extra",) * len(COLLIDING_COLUMNS)
    }


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = queries.read_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_fold_without_label_leakage(
    spark, sample_dir, tmp_path, query, label
):
    true_labels = dict(
        queries.read_table(spark, sample_dir, "labels")
        .select("doc_id", label)
        .collect()
    )
    held_out_ids = {n for n in true_labels if zlib.crc32(str(n).encode()) % 5 == 0}
    flipped_labels = [
        (n, 1 - value if n in held_out_ids else value)
        for n, value in true_labels.items()
    ]
    spark.createDataFrame(flipped_labels, ["doc_id", label]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    predictions = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    scores_after_flip = {
        row.doc_id: row.score for row in query(spark, str(tmp_path)).collect()
    }
    assert {n for n in true_labels if predictions[n].held_out} == held_out_ids
    assert sum(
        predictions[n].predicted == true_labels[n] for n in held_out_ids
    ) >= 0.95 * len(held_out_ids)
    assert scores_after_flip == pytest.approx(
        {n: row.score for n, row in predictions.items()}, abs=1e-6
    )
