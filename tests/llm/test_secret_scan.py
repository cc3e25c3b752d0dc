"""Tests for secret detection and redaction. All credentials are fake."""

import time

import pytest
from pyspark.sql import functions as F

from backissue.llm.assignments import extract_assignments
from backissue.llm.secret_scan import redacted, find_secrets
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan

HEX = "0123456789abcdef01"
CASES = {
    f"😀 Password={HEX} end": [("assign", HEX), ("hex", HEX)],
    "x AKIA0123456789ABCD y AKIA0123456789ABC": [("access", "AKIA0123456789ABCD")],
    "'API_KEY' : 'abcdefghijkl'": [("assign", "abcdefghijkl")],
    "ſecret=abcdefghijklmnop": [],
    'db_pwd = "Tr0ub4dor&3"': [("literal", "Tr0ub4dor&3")],
    'a = "Zx81"\nb = a + "Qq7!"\nclientSecret = b': [
        ("literal", "Zx81"),
        ("literal", "Qq7!"),
    ],
    'a = "Zx81-Qq7!"\na = read()\nsecret = a': [],
    'HALF=Zx81\nexport SIGNING_KEY="${HALF}!tail"': [
        ("literal", "Zx81"),
        ("literal", "!tail"),
    ],
    'passphrase: str = f"Zx81 Qq7!"': [("literal", "Zx81 Qq7!")],
    'var authToken string = "Zx81-Qq7!"': [("literal", "Zx81-Qq7!")],
    "env['DB_PASSWORD'] = 'Zx81-Qq7!'": [("literal", "Zx81-Qq7!")],
    "database:\n  password: Zx81:Qq7!\n  port: 54321": [("literal", "Zx81:Qq7!")],
    '#define MASTER_KEY "Zx81-Qq7!"': [("literal", "Zx81-Qq7!")],
    "<password>Zx81-Qq7!</password>": [("literal", "Zx81-Qq7!")],
    "run --db-password=Zx81-Qq7!": [("literal", "Zx81-Qq7!")],
    'dsn = "db://host?user=bob&pwd=Zx81-Qq7!&ssl=1"': [("literal", "Zx81-Qq7!")],
    'password == "Zx81-Qq7!"': [],
    'password = getpass("Zx81-Qq7!")': [],
    'password_file = "/run/Zx81-Qq7!"': [],
    'tokenizer = "Zx81-Qq7!"': [],
    'password = "<your value>"; secret = "${FROM_ENV}"': [],
    "The secret: nobody knows it.": [],
}


def test_detects_regex_matches_and_lexed_literals(spark):
    texts = [*CASES, *EDGE_CASE_TEXTS]
    scanned_df = documents(spark, texts).select("text", find_secrets("text"))
    actual = {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in scanned_df.collect()
    }
    assert actual == {text: CASES.get(text, []) for text in texts}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f"token={HEX}, then {HEX}", "word " * 100_000 + HEX, *EDGE_CASE_TEXTS]
    actual = dict(
        documents(spark, texts).select("doc_id", redacted("text", "#")).collect()
    )
    expected = ["token=#, then #", "word " * 100_000 + "#", *EDGE_CASE_TEXTS]
    assert actual == dict(enumerate(expected))


def test_redacted_text_contains_no_secrets(spark):
    secrets_df = documents(spark, list(CASES)).select(
        F.explode(find_secrets(redacted("text")))
    )
    assert secrets_df.collect() == []


@pytest.mark.parametrize(
    "piece",
    [
        "a=",
        "a:",
        's = s + "x1"\n',
        "s = s + s\n",
        'k="a=" + ',
        "<a>",
        "-",
        "a",
        'a="',
        "a=1(",
    ],
)
def test_lexing_takes_linear_time(piece):
    start_time = time.process_time()
    list(extract_assignments('s = "x1"\n' + piece * 40_000))
    assert time.process_time() - start_time < 3


def test_scan_avoids_shuffle_and_handles_empty_input(spark):
    scanned_df = spark.range(0).select(find_secrets(F.col("id").cast("string")))
    assert "Exchange" not in get_executed_plan(scanned_df)
    assert scanned_df.collect() == []
