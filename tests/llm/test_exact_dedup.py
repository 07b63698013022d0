import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import trim

from recallyard.llm.exact_dedup import exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    numbered,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import settings


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_spanning_partitions_match_brute_force(spark, keep, choose):
    rng = random.Random(2)
    long_text = prose(rng, 300_000)
    texts = (
        ["Hot Text"] * 400
        + ["hot text"] * 200
        + ["Ä", "ä", "İ", "i", long_text, long_text, long_text + "!"]
    )
    texts += [f"a long common opening, then {rng.randrange(300)}" for _ in range(900)]
    docs = numbered(texts + EDGE_CASE_TEXTS * 2)
    docs += [docs[0], (None, "hot text"), (None, "alone")]

    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[lower_ascii(text)].append(doc_id)
    expected = [
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for keep_id in [choose(set(ids) - {None}, default=None)]
        for doc_id in ids
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        result_df = exact_duplicates(make_documents_df(spark, docs), keep)
        assert collect_sorted_rows(result_df, *result_df.columns) == sort_rows(expected)


def test_supports_custom_normalisation(spark):
    docs_df = make_documents_df(spark, [(1, " a"), (2, "a "), (3, "A")])
    result_df = exact_duplicates(docs_df, normalised=trim("text"))
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_groups_texts_with_duplicate_or_null_ids(spark, doc_id):
    docs_df = make_documents_df(
        spark, [(doc_id, f"text {i % 100}") for i in range(200)]
    )
    actual = collect_sorted_rows(
        exact_duplicates(docs_df), "keep_id", "group_size", "kept"
    )
    assert actual == [(doc_id, 2, True)] * 200
