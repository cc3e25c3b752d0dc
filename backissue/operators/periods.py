"""Gaps and islands: find maximal runs of consecutive steps, such as snapshots or hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backissue.operators.joins import lookup_join
from backissue.operators.ordered import with_row_number
from backissue.session import spool


def consecutive_runs(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's runs of consecutive ``step`` integers, as ``first_step`` and ``last_step``.

    Steps are packed into 64-bit masks before the shuffle, so duplicate rows have no effect and
    no task processes a key's full history one step at a time.
    """
    blocks = df.groupBy(*key, F.expr("step - pmod(step, 64) AS base")).agg(
        F.expr("bit_or(shiftleft(1L, int(pmod(step, 64)))) AS mask"),
        F.expr("sequence(int(min(pmod(step, 64))), int(max(pmod(step, 64)))) AS bits"),
    )
    start_bits = "filter(bits, bit -> getbit(mask & ~shiftleft(mask, 1), bit) = 1)"
    end_bits = (
        "filter(bits, bit -> getbit(mask & ~shiftrightunsigned(mask, 1), bit) = 1)"
    )
    segments = blocks.selectExpr(
        "*", f"inline(arrays_zip({start_bits}, {end_bits})) AS (low, high)"
    )

    # Segments that are contiguous across blocks have the same number of missing steps before them.
    cumulative_steps = F.sum(F.expr("high - low + 1")).over(
        Window.partitionBy(*key).orderBy("base", "low")
    )
    runs = segments.withColumn("n_missed", F.expr("base + high") - cumulative_steps)
    return (
        runs.groupBy(*key, "n_missed")
        .agg(
            F.expr("min(base + low) AS first_step"),
            F.expr("max(base + high) AS last_step"),
        )
        .drop("n_missed")
    )


def presence_periods(
    observations: DataFrame, snapshots: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the periods in which each key is present, given rows of key and ``cycle_id``.

    ``snapshots`` defines the cycles to consider. A period spans ``n_cycles`` of them, from
    ``from_cycle_id`` (inclusive) to ``to_cycle_id`` (exclusive, null for an open period).
    """
    cycle_index, _ = spool(
        with_row_number(snapshots.select("cycle_id").distinct(), ["cycle_id"])
    )

    def join_cycle_index(
        df: DataFrame, cycle_column: str, step_column: str, on: str
    ) -> DataFrame:
        return lookup_join(
            df,
            cycle_index.toDF(cycle_column, step_column),
            on,
            "left",
            spread_by=", ".join(key),
        )

    runs = consecutive_runs(
        join_cycle_index(observations, "cycle_id", "step", on="cycle_id"), key
    )
    runs = runs.selectExpr("*", "last_step + 1 AS next_step")
    runs = join_cycle_index(runs, "from_cycle_id", "first_step", on="first_step")
    runs = join_cycle_index(runs, "to_cycle_id", "next_step", on="next_step")
    n_cycles = "next_step - first_step AS n_cycles"
    return runs.selectExpr(*key, "from_cycle_id", "to_cycle_id", n_cycles)
