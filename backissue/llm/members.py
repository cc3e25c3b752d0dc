"""Multi-member gzip files that tasks write atomically and read by byte range."""

import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from backissue.sources.files import HadoopFolder

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4


@dataclass(frozen=True)
class MemberFiles:
    """A directory accessible to all executors, on a shared mount, HDFS or an object store."""

    address: str

    def open(self, name: str) -> pa.NativeFile:
        file_system, root = FileSystem.from_uri(self.address)
        return file_system.open_input_file(f"{root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a file for an atomic write. A retried task can safely overwrite it."""
        file_system, root = FileSystem.from_uri(self.address)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        file_system.move(temp_path, f"{root}/{name}")


def get_member_files(spark: SparkSession, location: str) -> MemberFiles:
    return MemberFiles(HadoopFolder(spark, location).task_address("."))


def append_member(stream: pa.NativeFile, content: bytes) -> tuple[int, int]:
    """Append ``content`` as a gzip member and return its offset and compressed length."""
    return stream.tell(), stream.write(
        zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
    )


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 512):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 512).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(rows, 512):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
