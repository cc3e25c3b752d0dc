"""Skew-tolerant running sums and lag values over ordered groups.

A window function sends each group to one task, which fails when one run, story or article holds a
large share of the rows. Here the rows are first split into equally sized range partitions. Windows
run within a partition, and per-partition summary rows carry a group's state across partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backissue.functions.times import seconds_between
from backissue.session import checkpoint


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and ordered by ``order``, which must be unique within a group."""

    ranged: DataFrame
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition the rows. An empty ``key`` treats all rows as one group.

        Sampling the bounds takes an extra pass, so checkpoint ``df`` if it is expensive to compute.
        """
        partitioned = df.repartitionByRange(*key, *order).withColumn(
            "_range", F.spark_partition_id()
        )
        # The range bounds are sampled, so checkpoint to keep them stable across repeated reads.
        return cls(checkpoint(partitioned), key, order)

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop("_range")

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter the rows, preserving the range partitioning."""
        return replace(self, ranged=self.ranged.where(condition))

    def scan(
        self,
        *,
        running: Mapping[str, str] | None = None,
        total: Mapping[str, str] | None = None,
        previous: Mapping[str, str] | None = None,
    ) -> "OrderedGroups":
        """Add window columns, given as mappings from column name to SQL expression.

        ``running`` sums a non-null expression up to and including the current row, ``total`` sums
        one over the whole group, and ``previous`` lags one by a row (null in a group's first row).
        """
        partition_by = ", ".join(["_range", *self.key])
        order_by = ", ".join(self.order)
        local_window = f"PARTITION BY {partition_by} ORDER BY {order_by}"
        summary_window = (
            f"PARTITION BY {', '.join(self.key)} " if self.key else ""
        ) + "ORDER BY _range"
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        running_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

        summary_exprs = []
        carry_exprs = []
        result_exprs = []
        for name, expr in (running or {}).items():
            summary_exprs.append(f"sum({expr}) AS _{name}")
            carry_exprs.append(
                f"sum(_{name}) OVER ({summary_window} {preceding_frame}) AS _{name}"
            )
            result_exprs.append(
                f"sum({expr}) OVER ({local_window} {running_frame}) + nvl(_{name}, 0) AS {name}"
            )
        for name, expr in (total or {}).items():
            summary_exprs.append(f"sum({expr}) AS _{name}")
            carry_exprs.append(
                f"sum(_{name}) OVER ({summary_window} {full_frame}) - _{name} AS _{name}"
            )
            result_exprs.append(
                f"sum({expr}) OVER ({local_window} {full_frame}) + nvl(_{name}, 0) AS {name}"
            )
        for name, expr in (previous or {}).items():
            summary_exprs.append(f"max_by({expr}, struct({order_by})) AS _{name}")
            carry_exprs.append(f"lag(_{name}) OVER ({summary_window}) AS _{name}")
            is_first = f"row_number() OVER ({local_window}) = 1"
            result_exprs.append(
                f"if({is_first}, _{name}, lag({expr}) OVER ({local_window})) AS {name}"
            )

        # Only the first and last group of a partition can cross its boundaries, so this has at
        # most two rows per shuffle partition.
        boundary_groups = (
            self.ranged.groupBy("_range", *self.key)
            .agg(*map(F.expr, summary_exprs))
            .selectExpr(
                "_range",
                *self.key,
                *carry_exprs,
                f"count(*) OVER ({summary_window} {full_frame}) AS __n",
            )
            .where("__n > 1")
        )
        joined = self.ranged.join(
            F.broadcast(boundary_groups), ["_range", *self.key], "left"
        )
        return replace(
            self, ranged=joined.selectExpr(*self.ranged.columns, *result_exprs)
        )


def with_row_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a global 1-based row number, ``seq_no``, without moving all rows to one partition."""
    return OrderedGroups.of(df, [], order).scan(running={"seq_no": "1"}).rows


def exact_medians(df: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Return the exact ``median`` of non-null values per key, averaging two middle values."""
    value_counts = df.where(f"{column} IS NOT NULL").groupBy(*key, column).count()
    cumulative_counts = OrderedGroups.of(value_counts, key, [column]).scan(
        running={"up_to": "count"}, total={"n": "count"}
    )
    middle_values = cumulative_counts.rows.where(
        "2 * (up_to - count) <= n AND n <= 2 * up_to"
    )
    return middle_values.groupBy(*key).agg(F.avg(column).alias("median"))


def longest_gaps(df: DataFrame, key: Sequence[str], time_column: str) -> DataFrame:
    """Return each key's longest ``gap_seconds`` between consecutive times, or 0 if it has one."""
    timestamps = OrderedGroups.of(
        df.select(*key, time_column).distinct(), key, [time_column]
    )
    grouped = timestamps.scan(previous={"before": time_column}).rows.groupBy(*key)
    return grouped.agg(
        F.nvl(F.max(seconds_between("before", time_column)), F.lit(0)).alias(
            "gap_seconds"
        )
    )
