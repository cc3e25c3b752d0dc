"""End-to-end tests for the corpus queries and pipeline."""

import base64
import hashlib
import html
import itertools
import math
import re
import struct
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from backissue.llm import pieces, queries
from tests.llm.support import generate_text, split_on_whitespace
from tests.llm.test_quality import bad_line, good_line


@pytest.fixture
def folder(folders):
    return folders["generated"]


def read_column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def collect_by_id(df, column_names):
    rows = df.select(column_names.split()).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def write_corpus(data_dir, ids, texts, labels, items):
    def to_int64_array(values):
        return pa.array(values, pa.int64())

    extra_columns = dict.fromkeys(
        ["n_chars", "score", "predicted", "component_id"], to_int64_array(ids)
    )
    tables = {
        "documents": {
            "doc_id": to_int64_array(ids),
            "text": pa.array(texts, pa.string()),
            **extra_columns,
        },
        "labels": {
            "doc_id": to_int64_array(range(len(labels))),
            "quality": to_int64_array(labels),
        },
        "benchmark": {
            "item_id": to_int64_array(range(len(items))),
            "text": pa.array(items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")


def test_nearest_embeddings_match_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
    expected = connection.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    actual = queries.nearest_embeddings(spark, folder).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_secret_spans_report_counts_and_digests(spark, folder):
    texts = read_column(folder, "documents", "text")
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        regex_spans = [
            span for span in row.spans.split(",") if not span.startswith("literal")
        ]
        assert row.base_sha256 == sha256(",".join(regex_spans).encode())
        hex_runs = re.findall("[0-9a-f]+", texts[row.doc_id])
        assert row.n_hex == sum(len(run) >= 16 for run in hex_runs)


def test_assignment_span_covers_full_match(spark, tmp_path):
    # These are fake test credentials.
    cases = {
        "😀 Token = '0123456789abcdef'": (1, 0, 1, "assign:2:27,hex:11:27"),
        "AKIA0123456789TOKEN=abcdefghijkl": (1, 1, 0, "access:0:19,assign:14:32"),
        "secret=abcdefghijk": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    write_corpus(tmp_path, range(len(cases)), list(cases), [], [])

    result_df = queries.secret_spans(spark, str(tmp_path))

    assert collect_by_id(
        result_df, "doc_id n_assign n_access n_hex spans base_sha256"
    ) == {
        i: (*expected, sha256(expected[-1].encode()))
        for i, expected in enumerate(cases.values())
    }


def test_language_model_is_fit_on_training_split_only(spark, folder):
    texts = read_column(folder, "documents", "text")
    tokens = {
        doc_id: [*split_on_whitespace(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for i, doc_tokens in tokens.items()
        if assign_fold(i, 7) != 2
        for token in doc_tokens
    )
    n_tokens = counts.total()
    rows = queries.language_model_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        base_score = sum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in token_counts
        )
        assert row[1:5] == (
            assign_fold(row.doc_id, 7) == 2,
            len(token_counts),
            sum(map(bool, token_counts)),
            n_tokens,
        )
        assert row.base_score == pytest.approx(base_score)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_contamination_matches_brute_force_ngram_search(spark, folder):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, text in read_column(folder, "benchmark", "text").items():
        if words := tokenize(text):
            for start in range(max(len(words) - 12, 1)):
                ngram_index[words[start : start + 13]].add(str(item_id))
    lengths, expected = set(map(len, ngram_index)), {}
    for doc_id, text in read_column(folder, "documents", "text").items():
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        digest = sha256(",".join(sorted(item_ids)).encode())
        is_contaminated = 20 * len(hit_positions) >= len(words) > 0
        expected[doc_id] = (
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            is_contaminated,
        )

    result_df = queries.benchmark_contamination(spark, folder)
    assert (
        collect_by_id(
            result_df, "doc_id n_words n_hit n_items items_sha256 contaminated"
        )
        == expected
    )
    assert any(row[-1] for row in expected.values())


def test_similar_documents_match_pairwise_comparison(spark, folder):
    def build_shingles(words):
        return {
            " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        }

    texts = read_column(folder, "documents", "text")
    shingles = {
        doc_id: build_shingles(split_on_whitespace(text))
        for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        passes_size_filter = 10 * len(shingles[a]) >= 9 * len(shingles[b]) > 0
        if passes_size_filter and 10 * len(shingles[a] & shingles[b]) >= 9 * len(
            shingles[a] | shingles[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)

    actual = collect_by_id(
        queries.similar_documents(spark, folder), "doc_id n_shingles component_id"
    )
    assert actual == {
        doc_id: (len(shingle_set), min(clusters[doc_id]))
        for doc_id, shingle_set in shingles.items()
    }
    assert any(len(cluster) > 1 for cluster in clusters.values())


def test_revisit_records_refer_to_first_page_with_same_payload(spark, folder):
    first_id_by_payload, expected = {}, {}
    for page_id, page in sorted(read_column(folder, "pages", "html").items()):
        payload = page.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected[page_id] = (len(payload), digest, *record)

    result_df = queries.archived_pages(spark, folder)
    assert (
        collect_by_id(
            result_df, "page_id payload_bytes payload_digest record_type refers_to"
        )
        == expected
    )


def test_piece_round_trips_match_full_text_encoding(spark, folder):
    processor = SentencePieceProcessor(model_file=str(queries.piece_model()))
    expected = {}
    for doc_id, text in read_column(folder, "documents", "text").items():
        ids = processor.encode(text, add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = processor.decode(ids)
        expected[doc_id] = (len(ids), sha256(packed), sha256(decoded.encode()))

    result_df = queries.piece_round_trips(spark, folder)
    assert (
        collect_by_id(result_df, "doc_id n_tokens ids_sha256 decoded_sha256")
        == expected
    )


def test_page_texts_match_article_content(spark, folder):
    def extract_article_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.sub("</?b>", "", inner_html))
            ).split()
        )

    actual = {
        row.page_id: row.text for row in queries.page_texts(spark, folder).collect()
    }
    assert actual == {
        i: extract_article_text(page)
        for i, page in read_column(folder, "pages", "html").items()
    }


def test_quality_is_predicted_for_held_out_documents(spark, folder):
    labels = read_column(folder, "labels", "quality")
    scores_df = queries.quality_scores(spark, folder)
    test_rows = [
        row for row in scores_df.where("held_out").collect() if row.doc_id in labels
    ]
    assert all(assign_fold(row.doc_id, 5) == 0 for row in test_rows)
    assert (
        sum(row.predicted == labels[row.doc_id] for row in test_rows)
        >= 0.97 * len(test_rows)
        > 0
    )


def test_shard_metadata_covers_all_documents(spark, folder):
    texts = {
        i: text.encode() for i, text in read_column(folder, "documents", "text").items()
    }
    rows = queries.document_shards(spark, folder).collect()
    assert {row[:3] for row in rows} == {
        (i, len(t) + 1, zlib.crc32(t)) for i, t in texts.items()
    }
    assert all(row.grown_shard in (row.shard, 8) for row in rows)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = [good_line(seed, 200) for seed in range(1, 41)]
    benchmark_text = generate_text(30, seed=999)
    texts = [*clean_texts, *(bad_line(seed, 100) for seed in range(20)), None, ""]
    texts += [
        clean_texts[0],
        clean_texts[1].replace(", and", ", or"),
        f"{good_line(77, 100)} The {benchmark_text}.",
    ]
    # This is a fake test password.
    texts.append(f"{good_line(78, 200)} The password=Zx81Qq7Zx81Qq7 is this.")
    ids = list(range(len(texts)))
    redacted_row = (ids[-1], texts[-1].replace("Zx81Qq7Zx81Qq7", "[REDACTED]"))
    edge_case_rows = [(None, good_line(79, 200)), (1000, good_line(80, 30_000))]
    duplicate_row = (2, clean_texts[2])
    low_quality_row_with_shared_id = (3, bad_line(81, 100))
    ids, texts = zip(
        *enumerate(texts),
        *edge_case_rows,
        duplicate_row,
        low_quality_row_with_shared_id,
    )
    write_corpus(tmp_path, ids, texts, [1] * 40 + [0] * 20, [benchmark_text])

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    actual = encoded_df.select(
        "doc_id", pieces.decode("ids", queries.piece_model())
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [*enumerate(clean_texts), redacted_row, *edge_case_rows]
    )


def test_stages_handle_empty_input_and_preserve_schema(spark, tmp_path):
    write_corpus(tmp_path, [], [], [], [])
    docs = queries.read_table(spark, str(tmp_path), "documents")

    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]

    assert [df.dtypes for df in results[:-1]] == [docs.dtypes] * 4
    assert [df.collect() for df in results] == [[]] * 5


def count_python_workers(plan):
    """Return the number of Python workers per task for each stage of a plan, final stage first."""
    n_workers = int("Arrow" in plan.nodeName())
    upstream_counts = []
    for index in range(plan.children().size()):
        child_workers, *child_upstream_counts = count_python_workers(
            plan.children().apply(index)
        )
        n_workers = n_workers + child_workers
        upstream_counts = upstream_counts + child_upstream_counts
    return (
        [0, n_workers, *upstream_counts]
        if "Exchange" in plan.nodeName()
        else [n_workers, *upstream_counts]
    )


def test_tokenization_uses_one_python_worker_per_task(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    write_corpus(tmp_path, [0, 1], [generate_text(20, seed=1), None], [], [])
    docs = queries.read_table(spark, str(tmp_path), "documents")

    encoded_df = pieces.encode(docs, queries.piece_model())
    tokenized_df = corpus_pipeline.tokenize(spark, docs, str(tmp_path))

    for df in (encoded_df, tokenized_df):
        assert max(count_python_workers(df._jdf.queryExecution().executedPlan())) == 1
    assert collect_by_id(tokenized_df, "doc_id ids") == collect_by_id(
        encoded_df, "doc_id ids"
    )
