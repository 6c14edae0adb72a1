"""Document keys and DataFrame helpers shared by the corpus operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.sources.workspace import materialize_as_parquet

DOCUMENT_KEY_COLUMNS = ["key_id", "key_hash"]
RELEASE_SHUFFLES_CONF = "spark.shiftledger.releaseShuffles"

_REPLICATION_BLOCK_SIZE = 100_000


def whole_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def build_document_key() -> list[Column]:
    """Build the non-null ``DOCUMENT_KEY_COLUMNS``, equal only for rows with equal id and text."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("key_id"),
        F.xxhash64(doc_id.isNull(), whole_text()).alias("key_hash"),
    ]


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its key, to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *build_document_key(), *columns)


def deduplicate_packed_rows(packed_df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep one :func:`pack_rows` row per key: the one whose non-text fields sort first as JSON."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return packed_df.groupBy(*key_columns).agg(F.min_by("row", tiebreaker).alias("row"))


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark deletes unused shuffle files before its next periodic cleanup.

    This briefly pauses the driver. If other jobs share the driver, set ``RELEASE_SHUFFLES_CONF`` to
    false and reduce ``spark.cleaner.periodicGC.interval`` instead.
    """
    if spark.conf.get(RELEASE_SHUFFLES_CONF, "true").lower() == "true":
        spark._jvm.System.gc()


def materialize_step(df: DataFrame, name: str) -> DataFrame:
    """Materialize an intermediate result as Parquet and release its upstream shuffle files."""
    materialized_df = materialize_as_parquet(df, name)
    release_shuffles(df.sparkSession)
    return materialized_df


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors don't need this package."""

    class PickleByValue:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(PickleByValue())


def replicate_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 1 in ``index_column``."""
    block_start = F.col("_first")
    count = F.col(count_column).cast("long")
    return (
        df.filter(count > 0)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), count, F.lit(_REPLICATION_BLOCK_SIZE))),
        )
        .withColumn(
            index_column,
            F.explode(
                F.sequence(
                    block_start,
                    F.least(count, block_start + _REPLICATION_BLOCK_SIZE - 1),
                )
            ),
        )
        .drop("_first")
    )
