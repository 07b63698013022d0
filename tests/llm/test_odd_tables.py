"""Test all operators and stages against empty tables, all-null texts and column name collisions."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from recallyard.llm.bpe import encode_texts
from recallyard.llm.decontamination import decontaminate
from recallyard.llm.exact_dedup import exact_duplicates
from recallyard.llm.licences import scan_licences
from recallyard.llm.line_dedup import drop_repeated_lines
from recallyard.llm.near_dedup import near_duplicates
from recallyard.llm.pii import redact_personal_data
from recallyard.llm.quality import score_quality, train_quality_model
from recallyard.llm.queries import get_multilingual_rank_path
from recallyard.llm.substring_dedup import drop_repeated_substrings
from recallyard.sources.scratch import materialize
from tests.llm.corpora import apply_random_edits, prose, collect_sorted_rows
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

CLASHING_COLUMNS = (
    "block row key content slice run node lists label folder identity first others kept KEEP_ID "
    "n_words n_hit n_dropped clean_text contaminated token_ids pii_spans licence quality_score "
    "text_hash component_id with.dot"
).split()


def scored(docs):
    return score_quality(
        docs, train_quality_model(docs, docs.selectExpr("doc_id", "1 AS quality"))
    )


# Maps each name to (operator, output column, expected value for null text).
OPERATORS = {
    "decontamination": (
        lambda docs: decontaminate(
            docs, docs.selectExpr("1 AS item_id", "'a' AS text")
        ),
        "n_hit",
        0,
    ),
    "exact": (exact_duplicates, "keep_id", 1),
    "tokens": (
        lambda docs: encode_texts(docs, get_multilingual_rank_path()),
        "token_ids",
        [],
    ),
    "near": (near_duplicates, "component_id", 1),
    "licences": (
        lambda docs: scan_licences(docs.withColumn("path", lit("a"))),
        "licence",
        None,
    ),
    "substrings": (drop_repeated_substrings, "kept_bytes", b""),
    "quality": (scored, "kept", False),
    "lines": (drop_repeated_lines, "clean_text", ""),
    "personal data": (redact_personal_data, "pii_spans", []),
}


def with_clashing_columns(docs):
    return docs.select("*", *[lit("mine").alias(name) for name in CLASHING_COLUMNS])


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_empty_tables_untyped_nulls_and_column_collisions(spark, name):
    operator, column, expected = OPERATORS[name]
    assert operator(make_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [{"doc_id": 1}] * 2).withColumn(
        "text", lit(None)
    )
    assert (
        collect_sorted_rows(operator(with_clashing_columns(docs_df)), "doc_id", column)
        == [(1, expected)] * 2
    )


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(10, 40)]
    items = [(1, "which of the following is the largest planet that circles the sun")]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", items)
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_input_schema(spark, folder):
    rng = random.Random(15)
    bodies = [prose(rng, 200) for _ in range(30)]
    texts = [f"{body}\nSubscribe now" for body in bodies] + ["### | " * 90] * 12
    texts += [None, "", apply_random_edits(rng, bodies[3], 1)]
    texts += [
        f"{prose(rng, 200)} Of the following is the largest planet that circles the sun"
    ]
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    docs_df = input_df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[5]])
    )

    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [33, 33, 31, 30]

    expected_texts = [texts[0], *bodies[1:]]
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, folder).filter(
        "n_tokens = size(token_ids)"
    )
    assert sorted(
        collect_sorted_rows(
            tokens_df, "doc_id", "text", "n_chars", "kept", "clean_text"
        )
    ) == [
        (doc_id, text, len(text), "mine", "mine")
        for doc_id, text in enumerate(expected_texts)
    ]


def test_pipeline_handles_empty_corpus(spark, folder):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
