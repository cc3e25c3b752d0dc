"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be updated in place or overwritten while it is being read. Each write therefore
goes to a new directory, called a *part*, and a numbered manifest lists the parts in the table.
Creating the next manifest commits the change, so readers see either the old or the new snapshot.
Upserts are copy-on-write: they rewrite the affected files, so reads are always plain scans.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backissue.operators.joins import filter_by_keys, with_match_flag, anti_join
from backissue.session import spooled
from backissue.sources.files import HadoopFolder
from backissue.sources.literals import create_empty_df

# Number of versions a reader can lag behind a long-running writer before its files are deleted.
RETAINED_VERSIONS = 24

# Path of the uncommitted part that this process has staged for each table.
_staged: dict[str, str] = {}


@dataclass(frozen=True)
class Part:
    """A data directory. If only some files are active, ``files`` has their ``path`` suffixes."""

    path: str
    n_rows: int | None = None
    files: list[str] | None = None


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``labels`` holds job metadata committed with the data."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    labels: dict = field(default_factory=dict)


class Table:
    """A versioned table that supports a single writer and concurrent readers."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str] = (),
        max_parts: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._folder = HadoopFolder(spark, location)
        self._name = self._folder.uri(".")
        self._max_parts = max_parts
        self._known = Version()
        self._written_here: set[str] = set()

    def version(self) -> Version:
        """Return the current version. Its number is 0 if the table does not exist yet."""
        version_number, step = self._known.number, 1
        while step:
            if self._folder.exists(_version_file(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number != self._known.number:
            self._known = self._load(version_number)
        return self._known

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self.read_parts(*self.version().parts)

    def read_parts(self, *parts: Part) -> DataFrame:
        """Read the given parts, whether or not they are committed."""
        if not parts:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.addresses(*parts))

    def added_since(self, version_number: int) -> DataFrame | None:
        """Return rows added since a version, or None if it is unknown or its parts have changed."""
        current = self.version()
        if not 0 < version_number <= current.number:
            return None
        old_parts = self._load(version_number).parts
        if any(part not in current.parts for part in old_parts):
            return None
        return self.read_parts(
            *(part for part in current.parts if part not in old_parts)
        )

    def addresses(self, *parts: Part) -> list[str]:
        """Return the directory and file URIs that a Parquet reader needs to load these parts."""
        roots = [(self._folder.uri(part.path), part.files or [""]) for part in parts]
        return [root + file for root, files in roots for file in files]

    def keys(self) -> DataFrame:
        return self.read().select(self.key)

    def count(self) -> int:
        """Return the row count from the manifest, scanning only if a part's count is unknown."""
        row_counts = [part.n_rows for part in self.version().parts]
        return self.read().count() if None in row_counts else sum(row_counts)

    def create_if_absent(self, seed: Sequence[Part] = ()) -> bool:
        """Create the table if missing. ``seed`` files are referenced, not copied or modified."""
        if self.version().number:
            return False
        self._switch(Version(), seed, {})
        return True

    def stage(self, df: DataFrame) -> Part:
        """Write rows to a new, uncommitted part and return it with its row count.

        Any part left staged by an earlier attempt in this process is deleted. Parts orphaned by
        other processes can never be committed and are listed by :meth:`unused_folders`.
        """
        if stale_path := _staged.get(self._name):
            self._folder.remove(stale_path)
        _staged[self._name] = path = _new_part_path()
        return self._write(df, path)

    def publish(self, part: Part, **labels) -> None:
        """Commit the staged part, replacing the table's contents."""
        self._unstage(part)
        self._switch(self.version(), [part], labels)

    def discard(self, part: Part) -> None:
        """Delete the staged part without committing it."""
        self._folder.remove(self._unstage(part))

    def overwrite(self, df: DataFrame, **labels) -> Part:
        """Replace the table's contents. ``df`` may be derived from the table itself."""
        part = self.stage(df)
        self.publish(part, **labels)
        return part

    def append(self, df: DataFrame, **labels) -> Part:
        """Append rows, filling missing columns with null. In a keyed table, keys must be new."""
        current = self.version()
        new_part = self._write(df, _new_part_path())
        if new_part.n_rows:
            self._switch(current, self._folded([*current.parts, new_part]), labels)
        return new_part

    def upsert(self, df: DataFrame, within: Part | None = None, **labels) -> Part:
        """Upsert rows, replacing all existing rows with matching keys, and return the new part.

        Only files with a matching key are rewritten. ``within`` is a part known to contain every
        existing match. If it is still in the current version, no other parts are scanned.
        """
        if not self.key:
            raise ValueError("Only a table with a key can be upserted.")
        current = self.version()
        new_part = self._write(df, _new_part_path())
        if new_part.n_rows:
            candidate_parts = [within] if within in current.parts else current.parts
            skipped_parts = [
                part for part in current.parts if part not in candidate_parts
            ]
            retained_parts = self._without(
                candidate_parts, self.read_parts(new_part).select(self.key)
            )
            self._switch(
                current,
                self._folded([*skipped_parts, *retained_parts, new_part]),
                labels,
            )
        return new_part

    def compact(self) -> None:
        """Compact the table into a single part."""
        if len(self.version().parts) > 1:
            self.overwrite(self.read())

    def unused_folders(self, kept_versions: int = 1) -> list[str]:
        """Return the URIs of parts not referenced by the latest ``kept_versions`` versions."""
        referenced_paths = self._paths_in_use(kept_versions)
        paths = (f"parts/{name}" for name in self._folder.names("parts"))
        return [
            self._folder.uri(path) for path in paths if path not in referenced_paths
        ]

    def release(self, kept_versions: int = RETAINED_VERSIONS) -> None:
        """Delete parts written by this instance that no retained version references."""
        for path in self._written_here - self._paths_in_use(kept_versions):
            self._written_here.remove(path)
            self._folder.remove(path)

    def _write(self, df: DataFrame, path: str) -> Part:
        self._written_here.add(path)
        metrics = Observation()
        observed_df = df.to(self.schema).observe(metrics, F.count("*").alias("n_rows"))
        observed_df.write.parquet(self._folder.uri(path))
        return Part(path, metrics.get["n_rows"])

    def _unstage(self, part: Part) -> str:
        if _staged.get(self._name) != part.path:
            raise ValueError(
                f"{part.path} is not staged, or a later attempt has replaced it."
            )
        return _staged.pop(self._name)

    def _without(self, parts: Sequence[Part], keys_df: DataFrame) -> list[Part]:
        """Rewrite files to drop rows matching ``keys_df`` and return the resulting parts.

        A single scan of the existing keys finds both the files to rewrite and the key prefilter's
        false positives, so the rewrite also needs only one scan.
        """
        if not parts:
            return []
        metrics = Observation()
        matched_file = F.when(F.col("is_match"), F.col("file_path"))
        count_exprs = (
            F.count_if(matched_file.contains(f"{part.path}/")) for part in parts
        )
        candidates_df = self._matches_by_file(parts, keys_df).observe(
            metrics,
            F.collect_set(matched_file).alias("files"),
            F.array(*count_exprs).alias("n_matched"),
        )
        with spooled(candidates_df.where("NOT is_match").select(self.key)) as (
            false_positives_df,
            _,
        ):
            match_counts = zip(parts, metrics.get["n_matched"], strict=True)
            fully_replaced_paths = {
                part.path
                for part, n_matched in match_counts
                if n_matched == part.n_rows
            }
            unaffected_parts, affected_parts = self._split(
                parts, set(map(_uri_to_path, metrics.get["files"]))
            )
            parts_to_rewrite = [
                part for part in affected_parts if part.path not in fully_replaced_paths
            ]
            if not parts_to_rewrite:
                return unaffected_parts
            new_part = self._write(
                anti_join(
                    self.read_parts(*parts_to_rewrite), keys_df, false_positives_df
                ),
                _new_part_path(),
            )
        return [*unaffected_parts, new_part] if new_part.n_rows else unaffected_parts

    def _matches_by_file(self, parts: Sequence[Part], keys_df: DataFrame) -> DataFrame:
        """Return existing keys that may match, with their ``file_path`` and ``is_match`` flag."""
        existing_keys_df = self.read_parts(*parts).select(
            *self.key, "_metadata.file_path"
        )
        return with_match_flag(
            filter_by_keys(existing_keys_df, keys_df), keys_df, "is_match"
        )

    def _split(
        self, parts: Sequence[Part], paths: set[str]
    ) -> tuple[list[Part], list[Part]]:
        """Split parts into ``(unmatched, matched)`` by whether each file is in ``paths``."""
        unassigned_files = paths | set(
            map(_uri_to_path, self.read_parts(*parts).inputFiles())
        )
        unmatched, matched = [], []
        for part in parts:
            root = self._folder.path(part.path)
            part_files = {
                path for path in unassigned_files if f"{path}/".startswith(f"{root}/")
            }
            unassigned_files -= part_files
            if part_files.isdisjoint(paths):
                unmatched.append(part)
                continue
            for target, files in (
                (unmatched, part_files - paths),
                (matched, part_files & paths),
            ):
                if suffixes := sorted(path.removeprefix(root) for path in files):
                    target.append(Part(part.path, files=suffixes))
        if unassigned_files:
            raise RuntimeError(
                f"{min(unassigned_files)} was read, but belongs to no part of {self._name}."
            )
        return unmatched, matched

    def _folded(self, parts: list[Part]) -> list[Part]:
        """If ``max_parts`` is exceeded, compact the newest parts, stopping at a much larger one."""
        if len(parts) <= self._max_parts:
            return parts
        sizes = [self._folder.n_bytes(part.path) for part in parts]
        start = len(parts) - 2
        while start and sizes[start - 1] <= 4 * sum(sizes[start:]):
            start -= 1
        compacted_df = self.read_parts(*parts[start:]).hint("rebalance")
        return [*parts[:start], self._write(compacted_df, _new_part_path())]

    def _switch(self, current: Version, parts: Sequence[Part], labels: dict) -> None:
        """Commit the version after ``current``. Fail if another writer has already committed it."""
        version = Version(
            current.number + 1, tuple(parts), {**current.labels, **labels}
        )
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version

    def _load(self, version_number: int) -> Version:
        manifest = json.loads(self._folder.read_text(_version_file(version_number)))
        return Version(
            version_number,
            tuple(Part(**part) for part in manifest["parts"]),
            manifest["labels"],
        )

    def _paths_in_use(self, kept_versions: int) -> set[str]:
        if kept_versions < 1:
            raise ValueError("The live version is always kept.")
        latest_number = self.version().number
        version_numbers = range(
            max(latest_number - kept_versions, 0) + 1, latest_number + 1
        )
        return {
            part.path for number in version_numbers for part in self._load(number).parts
        }


def _new_part_path() -> str:
    return f"parts/{uuid.uuid4().hex}"


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _version_file(version_number: int) -> str:
    return f"versions/{version_number:012d}.json"
