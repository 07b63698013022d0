"""Test the queries that read from a directory of tables, using the sample corpus."""

import hashlib
import html
import re

import numpy as np
import pytest

from recallyard.llm import queries
from recallyard.llm.quality import score_quality, train_quality_model
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, collect_sorted_rows
from tests.support import assert_same_table, connect_duckdb


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return connect_duckdb(folder).sql("SELECT doc_id, text FROM documents").fetchall()


def digest(content):
    return hashlib.sha256(content).hexdigest()


def collect_all_columns(df):
    return collect_sorted_rows(df, *df.columns)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.boilerplate_lines, queries.BOILERPLATE_LINES_SQL),
    ],
    ids=["overlap", "copies", "lines"],
)
def test_results_match_reference_sql(spark, folder, query, statement):
    assert_same_table(
        query(spark, folder).toArrow(),
        connect_duckdb(folder).sql(statement).to_arrow_table(),
    )


def test_token_round_trip(spark, folder, docs):
    tokenizer = brute_force.build_reference_tokenizer(
        queries.get_multilingual_rank_path()
    )
    expected = [
        (doc_id, len(token_ids), digest(token_ids.tobytes()), digest(text.encode()))
        for doc_id, text in docs
        for token_ids in [np.array(tokenizer.encode_ordinary(text), "<u4")]
    ]
    assert collect_all_columns(queries.token_round_trip(spark, folder)) == sort_rows(
        expected
    )


def test_near_duplicate_groups_match_brute_force(spark, folder, docs):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force.group_near_duplicates(docs, 3, 85)
    ]
    assert collect_all_columns(queries.near_duplicate_groups(spark, folder)) == expected


def test_repeated_passages_match_brute_force(spark, folder, docs):
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in brute_force.deduplicate_substrings(
            docs, 50
        )
    ]
    assert collect_all_columns(queries.repeated_passages(spark, folder)) == expected


def test_page_texts_match_article_content(spark, folder):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = (
        connect_duckdb(folder).sql("SELECT page_id, url, html FROM pages").fetchall()
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_all_columns(queries.page_texts(spark, folder)) == sort_rows(expected)


def test_detects_pii_without_flagging_clean_documents(spark, folder, docs):
    rows_by_id = {row.doc_id: row for row in queries.pii_spans(spark, folder).collect()}
    for doc_id, text in docs:
        row, high_confidence_spans = rows_by_id[
            doc_id
        ], brute_force.find_high_confidence_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in high_confidence_spans]
        assert row.base_sha256 == digest(",".join(formatted_spans).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(
            high_confidence_spans
        )
        heuristic_spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, pattern in (
                ("card", r"\b\d{16}\b"),
                ("secret", r'(?i)(?<=token = ")\w{40}'),
            )
            for match in re.finditer(pattern, text)
        ]
        assert {*formatted_spans, *heuristic_spans} <= set(row.spans.split(","))
        assert re.search(r"\d{3}", text) or row.spans == ",".join(formatted_spans)


def test_quality_model_accuracy_on_held_out_labels(spark, folder):
    docs_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = score_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.95
    assert queries.quality_scores(spark, folder).count() == docs_df.count()
