"""Test helpers and small DataFrames for the corpus operators. All texts are synthetic."""

import random
import re

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "two words",
    "  Two\twords\n",
    "É é ſ K 😀 a b \x00 nul",
    "same " * 300,
    "x" * 50_000,
]


def words(count, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(count, seed, vocabulary=5000):
    return " ".join(words(count, seed, vocabulary))


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def table(spark, n_partitions=3, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def documents(spark, texts, ids=None):
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    colliding_columns = [
        "words",
        "block",
        "shard",
        "score",
        "start",
        "size",
        "ids",
        "count",
    ]
    return table(
        spark,
        doc_id=pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        text=pa.array(texts, pa.string()),
        **dict.fromkeys(
            colliding_columns, pa.array(["extra"] * len(texts), pa.string())
        ),
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
