"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(master: str) -> bool:
    """Return whether a master URL runs Spark in local mode."""
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session that has no checkpoint folder at all falls back on a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shiftledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory. The caller is responsible for cleanup."""
    return f"{get_shared_folder(spark)}/shiftledger/{spark.sparkContext.applicationId}"


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, for jobs without an output path."""
    return f"{get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but as compressed Parquet: smaller, with a known size."""
    spark = df.sparkSession
    path = new_work_path(spark, prefix)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
