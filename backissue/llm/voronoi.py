"""Exact top-k inner product search, implemented as a Voronoi k-nearest-neighbour join.

An extra coordinate maps all vectors onto a sphere, where a higher inner product means a shorter
distance (Bachrach and others, "Speeding up the Xbox recommender system", 2014). Queries and data
are then assigned to the cell of their nearest pivot, and queries in neighbouring cells are
grouped. Per-cell statistics bound the distance to each group's neighbours, and a row is replicated
only to the groups for which it is a candidate (Lu, Shen, Chen and Ooi, "Efficient processing of k
nearest neighbor joins using MapReduce", 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from backissue.llm.scratch import materialize
from backissue.sources.literals import create_empty_df

_QUERIES_PER_PIVOT = 128
_MIN_PIVOTS = 16
_MIN_GROUPS = 6
_SAMPLE_PER_PIVOT = 16
_SCORES_AT_ONCE = 1 << 20
# Bounds are widened by this fraction of the sphere's radius, far more than any rounding error.
_SLACK = 1e-5


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = 512,
    tile_queries: int = 4096,
    tile_rows: int = 32768,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``. Matches with the query's own id are excluded, and
    ties go to the smaller id. Integer vectors give integer scores, exact as long as they fit in 64
    bits. Shorter vectors are zero-padded. Rows with a null id or vector, or with a null or
    non-finite component, are ignored; duplicate rows count once.

    At most ``16 * max_pivots`` vectors are collected to choose pivots, which affects only speed.
    Groups of any size are processed in tiles of about ``tile_queries`` by ``tile_rows``.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = (df.schema["vector"].dataType.elementType for df in (queries, data))
    is_integer = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    schema = f"query_id long, vec_id long, score {'long' if is_integer else 'double'}"
    queries, data = _filter_valid_vectors(queries), _filter_valid_vectors(data)
    query_stats = _compute_vector_stats(queries)
    data_stats = _compute_vector_stats(data)
    if not query_stats.n_rows or not data_stats.n_rows:
        return _rank_candidates(
            create_empty_df(data.sparkSession, StructType.fromDDL(schema)), k
        )

    sphere = _SphereTransform(
        max(query_stats.width, data_stats.width), math.sqrt(data_stats.longest) or 1.0
    )
    n_pivots = min(
        max_pivots, max(_MIN_PIVOTS, query_stats.n_rows // _QUERIES_PER_PIVOT)
    )
    pivots = _choose_pivots(data, sphere, n_pivots)
    queries = materialize(_assign_cells(queries, sphere.lift_queries, pivots)).rows
    data = materialize(_assign_cells(data, sphere.lift_data, pivots)).rows

    slack = _SLACK * sphere.radius
    # Small enough to broadcast: at most one row per pair of pivots.
    groups, routes = _routes(queries, data, pivots, k, slack, tile_queries, tile_rows)
    tiled_queries = queries.join(F.broadcast(groups), "cell").selectExpr(
        "group",
        "pmod(xxhash64(vec_id), n_parts) AS part",
        "explode(sequence(0L, n_slices - 1)) AS slice",
        "vec_id",
        "vector",
    )
    candidates = data.join(F.broadcast(routes), "cell").where(
        "distance >= min_distance"
    )
    tiled_data = candidates.selectExpr(
        "group",
        "explode(sequence(0L, n_parts - 1)) AS part",
        "pmod(xxhash64(vec_id), n_slices) AS slice",
        "vec_id",
        "vector",
    )

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            query_table,
            data_table,
            k,
            sphere.width,
            np.int64 if is_integer else np.float64,
        )

    tile_keys = ["group", "part", "slice"]
    tiles = tiled_queries.groupBy(tile_keys).cogroup(tiled_data.groupBy(tile_keys))
    return _rank_candidates(tiles.applyInArrow(search_tile, schema), k)


@dataclass(frozen=True)
class _SphereTransform:
    width: int
    radius: float

    def lift_data(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width, np.float64)
        residual = np.maximum(self.radius**2 - (points**2).sum(axis=1), 0)
        return np.column_stack([points, np.sqrt(residual)])

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1, np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        return points * self.radius / np.where(norms > 0, norms, 1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> nvl(abs(double(x)) < double('inf'), false))"
    non_null_df = df.selectExpr("bigint(vec_id) AS vec_id", "vector").where(
        "vec_id IS NOT NULL"
    )
    return non_null_df.where(is_finite)


def _compute_vector_stats(df: DataFrame):
    return df.selectExpr(
        "count(*) AS n_rows",
        "max(size(vector)) AS width",
        "max(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)) AS longest",
    ).first()


def _choose_pivots(
    data: DataFrame, sphere: _SphereTransform, n_pivots: int
) -> np.ndarray:
    """Return the centroids after a few k-means iterations on a sample, seeded farthest-first."""
    sample = (
        data.orderBy(F.xxhash64("vec_id")).limit(n_pivots * _SAMPLE_PER_PIVOT).toArrow()
    )
    points = sphere.lift_data(sample["vector"])
    seeds = []
    min_distances = np.full(len(points), np.inf)
    while len(seeds) < n_pivots and min_distances.max() > 0:
        seeds.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[seeds[-1]], axis=1)
        )
    pivots = points[seeds]
    for _ in range(5):
        cells = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.stack(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_cells(df: DataFrame, transform, pivots: np.ndarray) -> DataFrame:
    """Add the ``cell`` of the nearest pivot and the ``distance`` from it."""

    @F.arrow_udf("cell long, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(transform(vectors), pivots)
        fields = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(fields, ["cell", "distance"])

    return df.withColumn("nearest", find_nearest_pivot("vector")).select(
        "vec_id", "vector", "nearest.*"
    )


def _routes(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    slack: float,
    tile_queries: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each ``group``'s query cells, and its data cells with a ``min_distance`` cutoff."""
    query_cells, n_queries, query_radii = _summarize_cells(queries)
    data_cells, n_rows, data_radii = _summarize_cells(data)
    # Keep k + 1 rows per cell, since one of them may be the query itself.
    rank = F.dense_rank().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest_df = data.withColumn("place", rank).where(F.col("place") <= k + 1)
    nearest_df = nearest_df.groupBy("vec_id").agg(
        F.min(F.struct("distance", "cell")).alias("at")
    )
    row_distances, row_cells = (
        column.to_numpy() for column in nearest_df.select("at.*").toArrow().columns
    )

    def compute_min_distances(member: int) -> np.ndarray:
        pivot_distances = np.linalg.norm(pivots - pivots[query_cells[member]], axis=1)
        upper_bounds = np.sort(
            query_radii[member] + pivot_distances[row_cells] + row_distances
        )
        search_radius = upper_bounds[k] + slack if len(upper_bounds) > k else np.inf
        return pivot_distances[data_cells] - query_radii[member] - search_radius

    groups, routes = [], []
    capacity = min(tile_queries, n_queries.sum() // _MIN_GROUPS)
    for group, members in enumerate(
        _group_nearby_cells(pivots[query_cells], n_queries, capacity)
    ):
        min_distances = np.min(
            [compute_min_distances(member) for member in members], axis=0
        )
        is_candidate = data_radii >= min_distances
        tiling = {
            "group": group,
            "n_parts": math.ceil(n_queries[members].sum() / tile_queries),
            "n_slices": math.ceil(n_rows[is_candidate].sum() / tile_rows),
        }
        groups.append(_with_constants(tiling, cell=query_cells[members]))
        routes.append(
            _with_constants(
                tiling,
                cell=data_cells[is_candidate],
                min_distance=min_distances[is_candidate],
            )
        )

    tables = (pa.concat_tables(parts).combine_chunks() for parts in (groups, routes))
    return tuple(map(data.sparkSession.createDataFrame, tables))


def _group_nearby_cells(
    centroids: np.ndarray, sizes: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Greedily group the largest remaining cell with its nearest cells, up to ``capacity``.

    A row needed by several cells in a group is then replicated once instead of once per cell.
    """
    remaining = np.argsort(-sizes, kind="stable")
    while len(remaining):
        distances = np.linalg.norm(
            centroids[remaining] - centroids[remaining[0]], axis=1
        )
        nearest = np.argsort(distances, kind="stable")
        selected = nearest[
            : max(1, np.count_nonzero(sizes[remaining[nearest]].cumsum() <= capacity))
        ]
        yield remaining[selected]
        remaining = np.delete(remaining, selected)


def _with_constants(constants: dict[str, int], **columns: np.ndarray) -> pa.Table:
    n_rows = len(columns["cell"])
    return pa.table(
        columns | {name: np.full(n_rows, value) for name, value in constants.items()}
    )


def _summarize_cells(df: DataFrame) -> list[np.ndarray]:
    summaries = df.groupBy("cell").agg(F.count("*"), F.max("distance")).toArrow()
    return [column.to_numpy() for column in summaries.columns]


def _top_k_in_tile(
    query_table: pa.Table, data_table: pa.Table, k: int, width: int, dtype
) -> pa.Table:
    query_ids, queries = _deduplicate_vectors(query_table, width, dtype)
    ids, points = _deduplicate_vectors(data_table, width, dtype)
    results = [(query_ids[:0], ids[:0], np.empty(0, dtype))]
    if len(queries) and len(points):
        max_abs_values = [
            float(np.abs(matrix).max(initial=0)) for matrix in (queries, points)
        ]
        if width * math.prod(max_abs_values) < 2**53:
            # Doubles represent these sums exactly and multiply much faster than integers.
            queries, points = queries.astype(np.float64), points.astype(np.float64)
        n_candidates = min(k + 1, len(ids))
        batch_size = max(1, _SCORES_AT_ONCE // len(ids))
        for start in range(0, len(queries), batch_size):
            scores = queries[start : start + batch_size] @ points.T
            cutoff = np.partition(scores, -n_candidates, axis=1)[:, [-n_candidates]]
            is_above = scores > cutoff
            is_tied = scores == cutoff
            max_ties = n_candidates - is_above.sum(axis=1, keepdims=True)
            query_idx, row_idx = np.nonzero(
                is_above | (is_tied & (is_tied.cumsum(axis=1) <= max_ties))
            )
            results.append(
                (
                    query_ids[start + query_idx],
                    ids[row_idx],
                    scores[query_idx, row_idx].astype(dtype),
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    neighbours = candidates.where("query_id != vec_id")
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def _deduplicate_vectors(
    table: pa.Table, width: int, dtype
) -> tuple[np.ndarray, np.ndarray]:
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return ids, _to_matrix(table["vector"], width, dtype)[first_indices]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int, dtype) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))
