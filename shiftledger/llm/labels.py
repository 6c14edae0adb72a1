"""Document labels and the train/holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.skew import build_lookup_table


def is_held_out(folds: int = 5) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string is divisible by ``folds``; false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % folds == 0, F.lit(False))


def get_training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``(doc_id, label)`` with ``column`` as the label, excluding the held-out fold."""
    return labels.filter(~is_held_out()).select("doc_id", F.col(column).alias("label"))


def average_labels_per_doc(labels: DataFrame) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, ignoring null ids and null labels."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("double")
    ).dropna()
    return build_lookup_table(valid_labels, ["doc_id"], F.avg("label").alias("label"))
