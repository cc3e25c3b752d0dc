"""Resolve ancestors in the stored rubric table, which may have dangling parent ids or cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.operators.taxonomy import ROOT_SUFFIX
from backissue.session import checkpoint_and_count


def with_parent(rubrics: DataFrame) -> DataFrame:
    """Add ``parent``, the id of the rubric that ``parent_id`` refers to, or null if there is none.

    Children reference a root by its id without the suffix, so ``{p}-up`` is preferred to ``p``.
    """
    base_id = f"left(id, length(id) - {len(ROOT_SUFFIX)})"
    aliases = rubrics.selectExpr(
        "id",
        f"explode(array(id, if(endswith(id, '{ROOT_SUFFIX}'), {base_id}, id))) AS parent_id",
    )
    # If two rubrics share an alias, max picks the root, whose suffixed id sorts last.
    parents = aliases.groupBy("parent_id").agg(F.max("id").alias("parent"))
    return rubrics.join(parents, "parent_id", "left")


def build_ancestor_paths(rubrics: DataFrame) -> DataFrame:
    """Return each rubric's ``id``, ``parent`` and the distinct ``ids`` from itself upwards.

    ``is_rooted`` is true if the path ends at a root, in which case ``titles`` aligns with ``ids``.
    Each pass doubles the path length (pointer jumping), so a depth of d takes log2(d) joins.
    """
    paths = with_parent(rubrics).selectExpr(
        "id",
        "parent",
        "array(id) AS ids",
        "array(nvl(title, id)) AS titles",
        "parent_id IS NULL AS is_rooted",
        "parent AS next_id",
    )
    while True:
        paths, n_incomplete = checkpoint_and_count(paths, "next_id IS NOT NULL")
        if not n_incomplete:
            return paths.drop("next_id")
        next_paths = paths.selectExpr(
            "id AS next_id", "struct(ids, titles, is_rooted, next_id) AS rest"
        )
        paths = paths.join(next_paths, "next_id", "left").selectExpr(
            "id",
            "parent",
            "nvl(array_union(ids, rest.ids), ids) AS ids",
            "nvl(concat(titles, rest.titles), titles) AS titles",
            "nvl(rest.is_rooted, is_rooted) AS is_rooted",
            "if(array_contains(ids || rest.ids, rest.next_id), null, rest.next_id) AS next_id",
        )
