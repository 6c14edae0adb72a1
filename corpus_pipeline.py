"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask and mix.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage takes
``(spark, docs, sf_dir)``, processes the full output of the previous stage, and preserves its input
columns, including any extra ones. Texts are not truncated, and empty input yields empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.decontamination import drop_contaminated
from shiftledger.llm.labels import get_training_labels
from shiftledger.llm.minhash import MinHashConfig
from shiftledger.llm.mixing import mix_sources
from shiftledger.llm.near_duplicates import drop_near_duplicates
from shiftledger.llm.pii import mask_pii
from shiftledger.llm.queries import SOURCE_WEIGHTS, read_documents, read_table
from shiftledger.llm.toxicity import drop_toxic_documents, fit_toxicity_model
from shiftledger.session import build_session
from shiftledger.sources.workspace import get_run_folder, materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    return drop_toxic_documents(
        docs, fit_toxicity_model(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each cluster of exact or near duplicates.

    Null ids sort last. All null and empty texts are kept.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-word n-gram or an entire item from the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags, keeping every row including duplicates.

    Null texts remain null. The ``n_chars`` column is recomputed if present.
    """
    masked_docs = mask_pii(docs)
    text_length = F.length("text").cast("long")
    return (
        masked_docs.withColumn("n_chars", text_length)
        if "n_chars" in docs.columns
        else masked_docs
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, with at most three copies of each.

    Null and empty texts are dropped. A null source is treated as a separate source, and duplicate
    rows are sampled independently.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_copies=3)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), f"after-{name}")
    return docs


if __name__ == "__main__":
    input_folder, output_folder = sys.argv[1:]
    session = build_session()
    run_pipeline(session, input_folder).write.parquet(output_folder)
    print(
        f"Unmasked copies of the corpus remain in {get_run_folder(session)}; delete it when done."
    )
