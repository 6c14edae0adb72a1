"""Small synthetic test corpora built from random nonsense words."""

import os
import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to every input to check for name collisions.
COLLIDING_COLUMNS = (
    "row key_id key_hash size words spans score label count start node copies rank digest weight "
    "host path verdict bad source_key toxic"
).split()

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo ñu zü".split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows and add any missing ``COLLIDING_COLUMNS``."""
    records = [dict(zip(column_types, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMNS if name not in column_types}
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def edge_case_rows(rng: random.Random) -> list[tuple]:
    """Return edge-case document rows.

    Covers null and empty texts; null, extreme and duplicate IDs; duplicate rows; and one very long
    text.
    """
    duplicate_text = random_text(rng, 120)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (None, random_text(rng, 30)),
        (None, random_text(rng, 30)),
        (None, None),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, random_text(rng, 20)),
        (9005, random_text(rng, 25)),
        (-(2**63), "😀 Ünï ΟΔΟΣ İ 漢字\u00a0x"),
        (2**63 - 1, random_text(rng, 60_000)),
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, converting nested arrays to tuples too."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(to_hashable(row) for row in df.select(*columns or "*").collect())


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InPandas", "InArrow"))


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
