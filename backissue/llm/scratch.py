"""Materialize intermediate tables in the shared scratch directory, with size-aware join hints."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from backissue.session import new_scratch_dir, shuffles_freed
from backissue.sources.files import HadoopFolder

# Tens of megabytes in memory, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000


class MaterializedRows(NamedTuple):
    """A file-backed DataFrame and its row count. Executor loss never triggers recomputation."""

    rows: DataFrame
    n_rows: int

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small. Rows must be narrow."""
        return (
            F.broadcast(self.rows) if self.n_rows <= MAX_BROADCAST_ROWS else self.rows
        )


def materialize(rows: DataFrame, output_dir: str | None = None) -> MaterializedRows:
    """Write the rows to a new directory (in shared scratch by default) and free the job's shuffles."""
    spark = rows.sparkSession
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    observation = Observation()
    with shuffles_freed(spark):
        rows.observe(observation, F.count("*").alias("n_rows")).write.parquet(
            output_dir, compression="zstd"
        )
    return MaterializedRows(
        spark.read.schema(rows.schema).parquet(output_dir), observation.get["n_rows"]
    )


@contextmanager
def stored(rows: DataFrame) -> Iterator[MaterializedRows]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    scratch_dir = new_scratch_dir(rows.sparkSession, "corpus")
    try:
        yield materialize(rows, scratch_dir)
    finally:
        HadoopFolder(rows.sparkSession, scratch_dir).remove(".")
