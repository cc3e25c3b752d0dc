"""Append-only log of every cycle's links, preserving the history that full refreshes overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue import schemas
from backissue.operators.joins import anti_join
from backissue.operators.links import parse_listings
from backissue.operators.responses import deduplicate_responses
from backissue.schemas import INT, LONG, TEXT, columns
from backissue.sources.files import HadoopFolder
from backissue.sources.literals import create_empty_df

_LINKS_SCHEMA = schemas.joined(
    columns(response_id=LONG, element_no=INT, cycle_id=LONG), schemas.LINKS
)
_STORAGE_SCHEMA = schemas.joined(_LINKS_SCHEMA, columns(body=TEXT, section=TEXT))


class LinkLog:
    """Link history stored as Parquet, partitioned as ``loads/load=N/section=S/cycle_id=C``.

    The ``links`` section has one row per link, ``quarantine`` one per invalid response and
    ``empty`` one per empty listing. A load writes all three in one pass and commits atomically.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, location)

    def links(self) -> DataFrame:
        return self._read().where("section = 'links'").selectExpr(*_LINKS_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        quarantined = self._read().where("section = 'quarantine'")
        return quarantined.select("response_id", "cycle_id", "rubric_id", "body")

    def add(self, responses: DataFrame) -> None:
        """Append the responses that are not in the log yet."""
        logged_ids = self._read().where("nvl(element_no, 0) = 0").select("response_id")
        new_responses = anti_join(deduplicate_responses(responses), logged_ids)
        listings = parse_listings(
            new_responses.withColumn("raw", F.col("body"))
        ).selectExpr(
            "response_id",
            "cycle_id",
            "request_id AS rubric_id",
            "if(elements IS NULL, raw, null) AS body",
            """CASE WHEN elements IS NULL THEN 'quarantine'
                    WHEN array_size(elements) = 0 THEN 'empty' ELSE 'links' END AS section""",
            "elements",
        )
        exploded = listings.selectExpr(
            "*", "posexplode_outer(elements) AS (element_no, element)"
        )
        exploded = exploded.select("*", "element.*").withColumnRenamed(
            "id", "object_id"
        )
        self._folder.create_parquet(
            f"loads/load={len(self._folder.names('loads')) + 1}",
            exploded.selectExpr(*_STORAGE_SCHEMA.names).write.partitionBy(
                "section", "cycle_id"
            ),
        )

    def _read(self) -> DataFrame:
        if not self._folder.exists("loads"):
            return create_empty_df(self.spark, _STORAGE_SCHEMA)
        return self.spark.read.schema(_STORAGE_SCHEMA).parquet(
            self._folder.uri("loads")
        )


def extend_link_log(responses: DataFrame, location: str) -> LinkLog:
    """Idempotently append listing responses to the log at ``location``."""
    link_log = LinkLog(responses.sparkSession, location)
    link_log.add(responses)
    return link_log
