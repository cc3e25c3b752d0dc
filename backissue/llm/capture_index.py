"""A two-level capture index in the ZipNum layout used by web archives.

Index lines start with a reversed-host URL key and are sorted and compressed in blocks. A sparse
directory stores the first line of each block. A lookup binary-searches the directory, then issues
range reads for only the blocks that may contain a match.
"""

import itertools
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from backissue.llm.members import (
    MemberFiles,
    append_member,
    rows_to_batches,
    get_member_files,
    read_member,
    batches_to_rows,
)
from backissue.sources.files import HadoopFolder

_DIRECTORY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_line": pa.binary(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_LINE_SCHEMA = pa.schema({"line": pa.binary()})
_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]+)?([^?#]*)\??([^#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for its matches.
_MAX_BYTE = b"\xff"


def url_key(url: Column | str) -> Column:
    """``http://www.Example.com/a?y=1&x=2#top`` as ``com,example)/a?x=2&y=1``; ``-`` for null."""
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, i) for i in (1, 2, 3, 4)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )
    return F.nvl(F.regexp_replace(key, r"[\x00-\x20]", "%20"), F.lit("-"))


@dataclass(frozen=True)
class CaptureIndex:
    spark: SparkSession
    location: str

    def write(self, lines_df: DataFrame, lines_per_block: int) -> None:
        """Build the index from the ``line`` column.

        Rows are range-partitioned on the full line, so a hot URL can span multiple files.
        """
        HadoopFolder(self.spark, self.location).make("blocks")
        files = self._files()

        def write_blocks(rows: Iterable[tuple]) -> Iterator[tuple]:
            for name, group in itertools.groupby(rows, itemgetter(0)):
                with files.create(name) as stream:
                    for block in itertools.batched(
                        (line for _, line in group), lines_per_block
                    ):
                        yield name, block[0], *append_member(
                            stream, b"\n".join([*block, b""])
                        )

        sorted_df = lines_df.repartitionByRange("line").sortWithinPartitions("line")
        file_lines_df = sorted_df.selectExpr(
            "printf('%05d.cdxj.gz', spark_partition_id())", "binary(line)"
        )
        directory_df = file_lines_df.toDF("file", "line").mapInArrow(
            lambda batches: rows_to_batches(
                write_blocks(batches_to_rows(batches)), _DIRECTORY_SCHEMA
            ),
            from_arrow_schema(_DIRECTORY_SCHEMA),
        )
        directory_df.write.parquet(f"{self.location}/directory")

    def directory(self) -> DataFrame:
        reader = self.spark.read.schema(from_arrow_schema(_DIRECTORY_SCHEMA))
        return reader.parquet(f"{self.location}/directory")

    def search(self, prefixes_df: DataFrame) -> DataFrame:
        """Return each ``line`` that starts with a ``prefix``, once per distinct matching prefix.

        One line per index file is collected to the driver to route prefixes to files. Each task
        keeps one file's directory and one block in memory, and reuses the loaded block for
        adjacent prefixes.
        """
        bounds = (
            self.directory()
            .groupBy("file")
            .agg(F.min("first_line").alias("first_line"))
        )
        bounds = sorted(bounds.collect(), key=itemgetter("first_line"))
        file_names = [row.file for row in bounds]
        first_lines = [bytes(row.first_line) for row in bounds]
        files = self._files()

        @F.arrow_udf("array<string>")
        def find_candidate_files(prefixes: pa.Array) -> pa.Array:
            candidates = [
                file_names[_find_prefix_range(first_lines, prefix)]
                for prefix in prefixes.to_pylist()
            ]
            return pa.array(candidates, pa.list_(pa.string()))

        def read_matches(rows: Iterable[tuple]) -> Iterator[tuple]:
            for name, group in itertools.groupby(rows, itemgetter(0)):
                with files.open(name) as file:
                    yield from zip(_read_matching_lines(file, group))

        distinct_prefixes_df = (
            prefixes_df.selectExpr("binary(prefix) AS prefix").dropna().distinct()
        )
        requests_df = distinct_prefixes_df.select(
            F.explode(find_candidate_files("prefix")), "prefix"
        )
        requests_df = requests_df.selectExpr("*", "null AS offset", "null AS length")
        partitioned_df = self.directory().union(requests_df).repartition("file")
        sorted_df = partitioned_df.sortWithinPartitions(
            "file", F.isnull("offset"), "first_line"
        )
        matches_df = sorted_df.mapInArrow(
            lambda batches: rows_to_batches(
                read_matches(batches_to_rows(batches)), _LINE_SCHEMA
            ),
            from_arrow_schema(_LINE_SCHEMA),
        )
        return matches_df.selectExpr("string(line) AS line")

    def _files(self) -> MemberFiles:
        return get_member_files(self.spark, f"{self.location}/blocks")


def _find_prefix_range(first_lines: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of files or blocks that may match, given their sorted first lines."""
    return slice(
        max(bisect_left(first_lines, prefix) - 1, 0),
        bisect_left(first_lines, prefix + _MAX_BYTE),
    )


def _read_matching_lines(file: pa.NativeFile, rows: Iterable[tuple]) -> Iterator[bytes]:
    """Yield the lines in ``file`` that match each requested prefix.

    ``rows`` must contain the file's sorted directory entries followed by the sorted prefixes.
    Prefix rows are identified by a null offset.
    """
    first_lines, byte_ranges = [], []
    cached_range, lines = None, []
    for _, key, offset, length in rows:
        if offset is not None:
            first_lines.append(key)
            byte_ranges.append((offset, length))
            continue
        for byte_range in byte_ranges[_find_prefix_range(first_lines, key)]:
            if byte_range != cached_range:
                cached_range = byte_range
                lines = read_member(file, *byte_range).split(b"\n")[:-1]
            yield from lines[
                bisect_left(lines, key) : bisect_left(lines, key + _MAX_BYTE)
            ]
