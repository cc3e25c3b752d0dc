"""Taxonomy queries: document flattening, validation, change history and hierarchy metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue import schemas
from backissue.operators import taxonomy
from backissue.operators.hierarchy import build_ancestor_paths
from backissue.operators.joins import lookup_join, filter_by_keys
from backissue.operators.keyed import key_violations
from backissue.operators.links import article_links
from backissue.operators.periods import presence_periods
from backissue.operators.responses import filter_changed_cycles, map_identical_cycles
from backissue.session import spool
from backissue.sources.dataset import Dataset


def flatten_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each well-formed taxonomy document into nodes numbered in document order."""
    return taxonomy.numbered_nodes(Dataset(spark, data_dir).read("taxonomy_responses"))


def synthetic_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a synthetic root rubric for each top-level key of each taxonomy document."""
    return taxonomy.roots(Dataset(spark, data_dir).read("taxonomy_responses"))


def taxonomy_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids that prevent well-formed taxonomy documents from loading."""
    ids = taxonomy.ids_of_invalid_trees(
        Dataset(spark, data_dir).read("taxonomy_responses")
    )
    return key_violations(ids, ["cycle_id", "id"]).selectExpr(
        "cycle_id", "nvl2(id, 'repeated', 'null') AS problem", "id", "n_rows"
    )


def taxonomy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rubrics the next refresh would add, remove, move or edit, with link counts."""
    dataset = Dataset(spark, data_dir)
    cycle_id, latest_rubrics = taxonomy.newest_rubrics(
        dataset.read("taxonomy_responses")
    )
    old = dataset.read("rubrics").selectExpr(
        "id", "struct(parent_id, title, uri) AS old"
    )
    new = latest_rubrics.selectExpr("id", "struct(parent_id, title, uri) AS new")
    changed = old.join(new, "id", "full").where("NOT old <=> new")
    link_counts = (
        dataset.read("rubrics_objects").groupBy(F.col("rubric_id").alias("id")).count()
    )
    diff = changed.join(link_counts, "id", "left").selectExpr(
        "id",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                WHEN old.parent_id <=> new.parent_id THEN 'edited'
                ELSE 'moved' END AS change_type""",
        *(
            f"{side}.{column} AS {side}_{column}"
            for column in ("parent_id", "title", "uri")
            for side in ("old", "new")
        ),
        "nvl(count, 0) AS n_links",
    )
    # Without a valid document the refresh leaves the table unchanged, so the diff is empty.
    return diff.limit(0) if cycle_id is None else diff


def rubric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each rubric, with validity ranges given as cycle ids."""
    responses = Dataset(spark, data_dir).read("taxonomy_responses")
    # The taxonomy rarely changes between polls, so flatten identical documents only once.
    cycles, _ = spool(map_identical_cycles(responses))
    sources = filter_by_keys(responses, cycles.selectExpr("source_id AS cycle_id"))
    trees, _ = spool(
        taxonomy.rubric_snapshots(sources).withColumnRenamed("cycle_id", "source_id")
    )
    valid_cycles = cycles.join(
        trees.select("source_id").distinct(), "source_id", "left_semi"
    )
    # Skip consecutive duplicate snapshots, since they neither open nor close a version.
    changed_cycles, _ = spool(filter_changed_cycles(valid_cycles))
    snapshots = lookup_join(trees, changed_cycles, "source_id", spread_by="id")
    return presence_periods(
        snapshots, changed_cycles, schemas.RUBRICS.names
    ).selectExpr(
        "id",
        "row_number() OVER (PARTITION BY id ORDER BY from_cycle_id) AS version_no",
        "parent_id",
        "title",
        "uri",
        "from_cycle_id",
        "to_cycle_id",
    )


def rubric_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rubric's root, depth, path and breadcrumb, or nulls if no root is reachable."""
    ancestor_paths = build_ancestor_paths(Dataset(spark, data_dir).read("rubrics"))
    child_counts = ancestor_paths.groupBy(F.col("parent").alias("id")).count()
    return ancestor_paths.join(child_counts, "id", "left").selectExpr(
        "id",
        "if(is_rooted, element_at(ids, -1), null) AS root_id",
        "if(is_rooted, array_size(ids) - 1, null) AS depth",
        "if(is_rooted, reverse(ids), null) AS path_ids",
        "if(is_rooted, concat_ws(' > ', reverse(titles)), null) AS breadcrumb",
        "nvl(count, 0) AS n_children",
    )


def subtree_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rubric's subtree size and its direct and subtree-wide distinct article counts."""
    dataset = Dataset(spark, data_dir)
    ancestor_paths = build_ancestor_paths(dataset.read("rubrics"))
    closure_table, _ = spool(
        ancestor_paths.selectExpr("id AS rubric_id", "explode(ids) AS id")
    )
    links = article_links(dataset.read("rubrics_objects"))
    subtree_links = lookup_join(
        links, closure_table, "rubric_id", spread_by="object_id"
    )
    deduped = subtree_links.groupBy("id", "object_id").agg(
        F.expr("any(id = rubric_id) AS is_direct")
    )
    article_counts = deduped.groupBy("id").agg(
        F.expr("count_if(is_direct) AS direct"), F.expr("count(*) AS below")
    )
    subtree_sizes = closure_table.groupBy("id").agg(F.expr("count(*) AS n_rubrics"))
    return subtree_sizes.join(article_counts, "id", "left").selectExpr(
        "id", "n_rubrics", "nvl(direct, 0) AS n_direct", "nvl(below, 0) AS n_subtree"
    )


_PARENTS_CTE = """
parents AS (
    SELECT r.id, r.parent_id, coalesce(r.title, r.id) AS name, coalesce(up.id, bare.id) AS parent
    FROM rubrics r
    LEFT JOIN rubrics up ON up.id = r.parent_id || '-up'
    LEFT JOIN rubrics bare ON bare.id = r.parent_id
)"""

RUBRIC_PATHS_SQL = f"""
WITH RECURSIVE {_PARENTS_CTE},
paths AS (
    SELECT id, id AS root_id, 0 AS depth, [id] AS path_ids, name AS breadcrumb
    FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.id, root_id, depth + 1, list_append(path_ids, p.id), breadcrumb || ' > ' || name
    FROM paths JOIN parents p ON p.parent = paths.id
)
SELECT r.id, root_id, depth, path_ids, breadcrumb,
       (SELECT count(*) FROM parents WHERE parent = r.id) AS n_children
FROM rubrics r LEFT JOIN paths USING (id)
"""

SUBTREE_ARTICLE_COUNTS_SQL = f"""
WITH RECURSIVE {_PARENTS_CTE},
subtrees AS (
    SELECT id, id AS member FROM rubrics
    UNION
    SELECT s.id, p.id FROM subtrees s JOIN parents p ON p.parent = s.member
)
SELECT id, count(DISTINCT member) AS n_rubrics,
       count(DISTINCT object_id) FILTER (member = id) AS n_direct,
       count(DISTINCT object_id) AS n_subtree
FROM subtrees LEFT JOIN rubrics_objects ON rubric_id = member AND kind = 'article'
GROUP BY id
"""
