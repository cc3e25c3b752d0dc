"""Per-key operators: deduplication, top-N selection and key validation.

Each one reduces its groups before the shuffle, so a hot key costs one row per input partition.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key. Nulls sort first."""
    return _pick_row_per_key(df, key, order_by, "min_by")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key. Nulls sort first."""
    return _pick_row_per_key(df, key, order_by, "max_by")


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``seq_no``.

    Spark applies a limit of up to 1,000 within each input partition before it shuffles.
    """
    seq_no = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("seq_no", seq_no).where(F.col("seq_no") <= n)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row for each value of ``key``, including null, over the lifetime of a stream.

    Spark's streaming deduplication has no map-side step, so all duplicates of a row would go to
    one task. To avoid that, each Arrow batch (10,000 rows by default) is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the null or duplicate keys, with their row counts in ``n_rows``."""
    has_null = " OR ".join(f"{column} IS NULL" for column in key)
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("n_rows"))
        .where(f"n_rows > 1 OR {has_null}")
    )


def _pick_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(
        f"`{column}`" for column in df.columns if column not in key
    )
    selected_row = F.expr(
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS picked"
    )
    return df.groupBy(*key).agg(selected_row).selectExpr(*key, "picked.*")
