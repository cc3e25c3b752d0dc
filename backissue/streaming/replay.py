"""Replay stored logs through a streaming job for a backfill or dry run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.session import new_scratch_dir
from backissue.sources.dataset import Dataset
from backissue.sources.files import HadoopFolder
from backissue.streaming.job import StreamJob


def replay(
    dataset: Dataset,
    job_factory: Callable[[Dataset, str], StreamJob],
    n_chunks: int = 3,
) -> DataFrame:
    """Feed all input rows to the job in ``n_chunks`` chunks and return its result.

    Rows are assigned round-robin, so each chunk spans the whole log and most rows arrive late.
    For each chunk, a new job instance resumes from the checkpoint.
    """
    scratch_dir = HadoopFolder(dataset.spark, new_scratch_dir(dataset.spark, "replay"))
    source = Dataset(dataset.spark, scratch_dir.uri("inbox"))
    location = scratch_dir.uri("job")
    input_tables = job_factory(source, location).inputs
    chunk_expr = F.monotonically_increasing_id() % n_chunks
    for table in input_tables:
        chunked_df = dataset.read(table).withColumn("delivery", chunk_expr)
        chunked_df.write.partitionBy("delivery").parquet(
            scratch_dir.uri(f"waiting/{table}")
        )
        scratch_dir.make(source.path(table))

    for chunk_id in range(n_chunks):
        for table in input_tables:
            partition_path = f"waiting/{table}/delivery={chunk_id}"
            if scratch_dir.exists(partition_path):
                scratch_dir.rename(
                    partition_path, f"{source.path(table)}/delivery={chunk_id}"
                )
        # The checkpoint is only used for this replay, so size state partitions to available cores.
        job_factory(source, location).catch_up(
            dataset.spark.sparkContext.defaultParallelism
        )
    return job_factory(source, location).result()
