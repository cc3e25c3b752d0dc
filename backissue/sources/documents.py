"""Read and write directories that store one document per file."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from backissue.sources.files import HadoopFolder


def read_documents(
    spark: SparkSession, location: str, pattern: str = "*.json"
) -> DataFrame:
    """Read each matching file as a single row with its ``name`` and raw binary ``content``."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(location)
    )
    return files_df.selectExpr("substring_index(path, '/', -1) AS name", "content")


def write_documents(documents_df: DataFrame, location: str) -> None:
    """Write each row's ``body`` verbatim as UTF-8 to the file ``name``, with no other output.

    Spark's writers generate their own file names and append a newline to each row, so the tasks
    write the files directly. Each file is written atomically, and task retries are idempotent.
    """
    folder = HadoopFolder(documents_df.sparkSession, location)
    folder.make()
    output_uri = folder.task_address(".")

    def write_partition(rows):
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(output_uri)
        for name, content in rows:
            if os.path.basename(name) != name:
                raise ValueError(f"{name!r} is not a plain file name.")
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            file_system.move(temp_path, f"{root}/{name}")

    documents_df.selectExpr("name", "cast(body AS binary)").foreachPartition(
        write_partition
    )
