"""Spark session setup and helpers for materializing intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from backissue.sources.files import HadoopFolder

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each cycle reuses the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The polling loop runs indefinitely, so unreferenced checkpoints must be cleaned up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Response bodies can be hundreds of kilobytes, and a whole batch is read into memory at once.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Text compresses well, so even small files and shuffles can be expensive and need splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Spark resends the full plan description to its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings come from spark-submit."""
    builder = SparkSession.builder.appName("backissue")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, _SQL_DEFAULTS)
    return configure_session(spark)


def configure_session(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys, keeping the last value. No other setting affects results."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str | int]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="backissue-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to shared storage so they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    # Re-alias the columns to avoid ambiguous references when joining a checkpoint to its source.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint the rows and, in the same pass, count those that meet the condition."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, F.count_if(F.expr(condition)).alias("n_rows"))
    )
    return checkpointed, observation.get["n_rows"]


def spool(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows to scratch Parquet files; return the reloaded DataFrame and row count.

    Unlike a checkpoint, the files give the planner accurate size statistics. Use this for join
    inputs, so that Spark broadcasts them if and only if they are small.
    """
    return _materialize_to_parquet(rows, new_scratch_dir(rows.sparkSession, "spool"))


@contextmanager
def spooled(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Materialize the rows like :func:`spool`, deleting the files when the context exits."""
    scratch_dir = new_scratch_dir(rows.sparkSession, "spool")
    try:
        yield _materialize_to_parquet(rows, scratch_dir)
    finally:
        HadoopFolder(rows.sparkSession, scratch_dir).remove(".")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup within the context, unless already configured.

    Spark otherwise keeps a finished job's shuffle files until the next garbage collection.
    """
    applied_keys = set_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _materialize_to_parquet(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    observation = Observation()
    rows.observe(observation, F.count("*").alias("n_rows")).write.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["n_rows"],
    )
