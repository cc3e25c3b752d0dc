"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid

from pyspark.sql import DataFrameWriter, SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(path)

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI. An already qualified URI is returned unchanged."""
        return self._child(name).toString()

    def path(self, name: str) -> str:
        """Return an entry's path without the scheme and host."""
        return self._child(name).toUri().getPath()

    def task_address(self, name: str) -> str:
        """Return an entry's location in a form that tasks can open with ``pyarrow.fs``."""
        return self.uri(name).removeprefix("file:").replace("s3a://", "s3://", 1)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.exists(subdir):
            return []
        statuses = self._fs.listStatus(self._child(subdir))
        # Fetch all paths as one "{a,b}" string. A Py4J call per entry would take minutes for a
        # year of cycles.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            entry[:-1] for entry in joined_paths.split(f"{self.uri(subdir)}/")[1:]
        )

    def n_bytes(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def make(self, subdir: str = ".") -> None:
        self._fs.mkdirs(self._child(subdir))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, name)

    def create_parquet(self, name: str, writer: DataFrameWriter) -> None:
        """Atomically create a subdirectory of Parquet files.

        This is safer than appending to a single directory, where Spark's next commit would also
        publish the output of completed tasks from a crashed application.
        """
        temp_path = f"_drafts/{uuid.uuid4().hex}"
        writer.parquet(self.uri(temp_path))
        self.make(f"{name}/..")
        self.rename(temp_path, name)

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name):
            raise FileExistsError(self.uri(new_name))
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {self.uri(name)} to {self.uri(new_name)}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path(self._root, name)
