"""Reader for a directory of input tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from backissue import schemas
from backissue.session import configure_session
from backissue.sources.files import HadoopFolder
from backissue.sources.table import Part, Table


class Dataset:
    """Reads the tables in a directory using their declared schemas.

    Each table is a Parquet file or directory named ``NAME.parquet``. If the directory is an
    archive with a versioned table of that name, its current version is read instead.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure_session(spark)
        self.folder = HadoopFolder(spark, location)

    def path(self, table_name: str) -> str:
        return self.folder.uri(f"{table_name}.parquet")

    def parts(self, table_name: str) -> list[Part]:
        """Return the table's parts with fully qualified URIs, or an empty list if it is missing."""
        if versioned_table := self._versioned(table_name):
            table_dir = HadoopFolder(self.spark, self.folder.uri(table_name))
            return [
                replace(part, path=table_dir.uri(part.path))
                for part in versioned_table.version().parts
            ]
        return (
            [Part(self.path(table_name))]
            if self.folder.exists(self.path(table_name))
            else []
        )

    def read(self, table_name: str) -> DataFrame:
        if versioned_table := self._versioned(table_name):
            return versioned_table.read()
        schema = schemas.BY_TABLE[table_name]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table_name))
            .selectExpr(*schema.names)
        )

    def read_stream(self, table_name: str, max_files: int = 1000) -> DataFrame:
        """Stream files recursively from the table's directory. Each file must have all columns."""
        reader = self.spark.readStream.schema(schemas.BY_TABLE[table_name])
        reader = reader.options(recursiveFileLookup=True, maxFilesPerTrigger=max_files)
        return reader.parquet(self.path(table_name))

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run a SQL query that references tables as ``{articles}`` and parameters as ``:name``."""
        tables = {
            name: self.read(name) for name in schemas.BY_TABLE if f"{{{name}}}" in query
        }
        return self.spark.sql(query, args=parameters, **tables)

    def _versioned(self, table_name: str) -> Table | None:
        if table_name not in schemas.PRIMARY_KEYS or not self.folder.exists(table_name):
            return None
        location = self.folder.uri(table_name)
        table = Table(
            self.spark,
            location,
            schemas.BY_TABLE[table_name],
            schemas.PRIMARY_KEYS[table_name],
        )
        return table if table.version().number else None
