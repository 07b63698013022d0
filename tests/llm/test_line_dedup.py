import random

import numpy as np
import pytest

from recallyard.llm.blocks import BlockConfig
from recallyard.llm.line_dedup import BloomFilter, drop_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    LARGE_SCALE_SIZING,
    EDGE_CASE_TEXTS,
    make_documents_df,
    numbered,
    prose,
    collect_sorted_rows,
)

COLUMNS = ("doc_id", "n_lines", "n_dropped", "clean_text")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(0).integers(
        0, 2**64, (2, 50_000), np.uint64
    )
    bloom = BloomFilter(len(members))
    bloom.add(members)
    assert bloom.may_hold(members).all()
    assert bloom.may_hold(non_members).mean() < 0.01


@pytest.mark.parametrize(
    ("min_documents", "min_length", "keep_first", "sizing"),
    [
        (10, 1, False, BlockConfig()),
        (10, 1, True, LARGE_SCALE_SIZING),
        (2, 3, True, LARGE_SCALE_SIZING),
    ],
)
def test_dropped_lines_match_brute_force(
    spark, min_documents, min_length, keep_first, sizing
):
    rng = random.Random(8)

    def generate_line():
        common_line = rng.choice(
            ["Menu", " MENU\r", "\vmenu", " menu", "", " ", "É", "éé"]
        )
        return rng.choice([common_line, prose(rng, 1, 100), prose(rng, 6)])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(20))) for _ in range(300)
    ]
    docs = numbered([*texts, "only here\n" * 50, *EDGE_CASE_TEXTS])
    docs += [(9000, "one document")] * 12 + [(None, "no id")] * 12

    docs_df = make_documents_df(spark, docs)
    result_df = drop_repeated_lines(
        docs_df, min_documents, min_length, keep_first, sizing
    )
    expected = brute_force.deduplicate_lines(
        docs, min_documents, keep_first, min_length
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == expected


def test_very_long_lines_are_compared_in_full(spark):
    long_line = prose(random.Random(9), 200_000)
    docs = [(3, long_line), (1, f"a\n{long_line}"), (2, long_line + "!")]
    result_df = drop_repeated_lines(make_documents_df(spark, docs), min_documents=2)
    assert collect_sorted_rows(result_df, "doc_id", "n_dropped") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]
