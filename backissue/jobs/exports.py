"""Export derived tables for downstream consumers. Rerunning a job replaces its output."""

import logging
import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.operators.articles import (
    entries,
    filter_loaded,
    cast_columns,
    with_entries,
)
from backissue.operators.links import extract_article_links, collect_rubric_sets
from backissue.schemas import ENTRY_FIELDS
from backissue.sources.files import HadoopFolder
from backissue.sources.table import Table

log = logging.getLogger(__name__)

# Sketches with 2^14 buckets have a standard error below 1%.
_SKETCH_PRECISION = 14

_MARKER_FILE = "_EXPORT"


def export_search_documents(
    articles: DataFrame, links: DataFrame, location: str
) -> DataFrame:
    """Write a JSON line for each loaded article that is not yet indexed for search."""
    unindexed = filter_loaded(articles).where("elastic_status IS NULL")
    with_authors = with_entries(unindexed, "authors", ["name"])
    documents = with_authors.join(
        collect_rubric_sets(links), "obj_id", "left"
    ).selectExpr(
        "obj_id",
        "title",
        "url",
        "release_date",
        "full_text AS `full-text`",
        "nvl(array_compact(entries.name), array()) AS author_names",
        "nvl(rubric_ids, array()) AS rubric_ids",
    )
    return _publish(documents, location, "json")


def export_typed_articles(articles: DataFrame, location: str) -> DataFrame:
    """Write the loaded articles with typed columns and nested entries."""
    return _publish(cast_columns(filter_loaded(articles)), location)


def export_entry_tables(articles: DataFrame, location: str) -> dict[str, DataFrame]:
    """Write the authors, images, links and projects of the loaded articles as separate tables."""
    return {
        column: _publish(
            entries(filter_loaded(articles), column), f"{location}/{column}"
        )
        for column in ENTRY_FIELDS
    }


def store_reach_sketches(responses: DataFrame, location: str) -> Table:
    """Upsert a HyperLogLog sketch of the listed articles for each rubric and cycle.

    ``responses`` must contain complete cycles. Sketches for other cycles are preserved, so their
    listings do not need to be reprocessed.
    """
    # Hash the IDs first: sketches ignore empty strings, which are valid IDs.
    sketch = F.hll_sketch_agg(F.xxhash64("object_id"), _SKETCH_PRECISION).alias(
        "sketch"
    )
    sketches = (
        extract_article_links(responses).groupBy("rubric_id", "cycle_id").agg(sketch)
    )
    table = Table(
        responses.sparkSession, location, sketches.schema, key=["rubric_id", "cycle_id"]
    )
    table.upsert(sketches)
    return table


def _publish(df: DataFrame, location: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` as plain files to a staging folder, move it to ``location`` and read it back.

    The previous export is kept in a hidden sibling folder. Raises ``FileExistsError`` if
    ``location`` contains anything other than an export.
    """
    spark = df.sparkSession
    folder = HadoopFolder(spark, location)
    if folder.names(".") and not folder.exists(_MARKER_FILE):
        raise FileExistsError(f"{location} is neither empty nor an earlier export.")
    staging_prefix = (
        f"../.{posixpath.basename(folder.path('.'))}.exports/{uuid.uuid4().hex}"
    )
    df.write.format(file_format).save(folder.uri(f"{staging_prefix}-draft"))
    folder.create_text(f"{staging_prefix}-draft/{_MARKER_FILE}", "")
    if folder.exists("."):
        folder.rename(".", f"{staging_prefix}-replaced")
    folder.rename(f"{staging_prefix}-draft", ".")
    log.info("Exported to %s", location)
    return spark.read.schema(df.schema).format(file_format).load(location)
