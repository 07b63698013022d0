"""Tests for quality scoring. All low-quality documents are synthetic."""

import random

from recallyard.llm.quality import CoTrainingConfig, score_quality, train_quality_model
from tests.llm.corpora import prose
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, lang string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def accepted(docs_df, model):
    return {
        row.doc_id for row in score_quality(docs_df, model).filter("kept").collect()
    }


def test_co_training_learns_unlabelled_spam_pattern_from_metadata(spark):
    rng = random.Random(12)

    def make_repetitive_text():
        return " ".join([prose(rng, 1)] * 80)

    clean_docs = [(prose(rng, 80), "news") for _ in range(300)]
    symbol_docs = [(prose(rng, 80).replace(" ", "$$ "), "farm") for _ in range(100)]
    repetitive_docs = [(make_repetitive_text(), "farm") for _ in range(200)]
    rows = [
        (doc_id, *doc, "en", 400)
        for doc_id, doc in enumerate(clean_docs + symbol_docs + repetitive_docs)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 300)) for doc_id in range(200, 400)],
    )
    test_rows = [
        (1, prose(rng, 80), "blog", "en", 400),
        (2, make_repetitive_text(), "blog", "en", 400),
    ]

    train_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    test_df = make_df(spark, DOCUMENTS_SCHEMA, test_rows)
    assert accepted(
        test_df, train_quality_model(train_df, labels_df, CoTrainingConfig(exchanges=0))
    ) == {1, 2}
    assert accepted(
        test_df, train_quality_model(train_df, labels_df, CoTrainingConfig(growth=0.3))
    ) == {1}


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(13)
    rows = [(doc_id, prose(rng, 50), "a", "en", 300) for doc_id in range(20)]
    rows += [(doc_id, "### " * 50, "a", "en", 300) for doc_id in range(20, 30)]
    rows += [(30, None, None, None, None), (31, " \n", "a", "en", -1), rows[0]]
    rows += [
        (None, prose(rng, 50), None, None, None),
        (32, "### " * 500_000, "a", "en", 2**40),
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(30)]
    labels += [(0, 1), (1, 0), (2, None), (None, 0), (3, 7), (999, 0)]

    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    model = train_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert accepted(docs_df, model) == {*range(20), None}
    assert score_quality(docs_df, model).filter(
        "quality_score BETWEEN 0 AND 1"
    ).count() == len(rows)


def test_keeps_all_texts_with_words_when_label_class_is_missing(spark):
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "###", "a", "en", 3), (2, "", "a", "en", 0)]
    )
    for labels in ([], [(1, 1)]):
        assert accepted(
            docs_df, train_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        ) == {1}
