"""Archive storage: the rubric, rubric-to-object link and article tables."""

from pyspark.sql import SparkSession

from backissue import schemas
from backissue.session import new_scratch_dir
from backissue.sources.dataset import Dataset
from backissue.sources.table import Table


class Archive:
    """The rubric, link and article tables under one location. Missing tables read as empty."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.tables = {
            name: Table(
                spark, f"{location}/{name}", schemas.BY_TABLE[name], primary_key
            )
            for name, primary_key in schemas.PRIMARY_KEYS.items()
        }
        self.rubrics = self.tables["rubrics"]
        self.links = self.tables["rubrics_objects"]
        self.articles = self.tables["articles"]
        self.cycle_log = Table(spark, f"{location}/cycle_log", schemas.CYCLE_LOG)

    def adopt(self, dataset: Dataset, *table_names: str) -> None:
        """Initialize each named table from its files in ``dataset``, unless it already exists."""
        for name in table_names:
            if parts := dataset.parts(name):
                self.tables[name].create_if_absent(parts)

    @classmethod
    def branch(cls, dataset: Dataset, *table_names: str) -> "Archive":
        """Create a scratch archive as a shallow clone of the named tables in ``dataset``.

        Jobs can run on it without modifying or copying the original files.
        """
        archive = cls(dataset.spark, new_scratch_dir(dataset.spark, "archive"))
        archive.adopt(dataset, *table_names)
        return archive
