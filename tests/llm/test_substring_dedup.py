import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recallyard.llm.blocks import BlockConfig
from recallyard.llm.substring_dedup import drop_repeated_substrings
from recallyard.llm.suffix_runs import front_encode, merge_runs
from tests.llm import brute_force
from tests.llm.corpora import (
    LARGE_SCALE_SIZING,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    numbered,
    prose,
    collect_sorted_rows,
)
from tests.support import physical_plan

COLUMNS = ("doc_id", "n_bytes", "removed_spans", "kept_bytes")


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("\0ab", min_size=4, max_size=4), min_size=1), min_size=1)
)
def test_loser_tree_merge_returns_sorted_order_and_common_prefix_lengths(runs):
    strings = [string.encode() for run in runs for string in sorted(run)]
    is_run_start = np.array(
        [not position for run in runs for position in range(len(run))]
    )
    prefix_lengths, suffixes = front_encode(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 4), is_run_start
    )
    run_starts = np.flatnonzero(is_run_start).tolist()
    order, lcp_array = merge_runs(
        run_starts, prefix_lengths.tolist(), suffixes.to_pylist()
    )

    expected = sorted(strings)
    assert [strings[index] for index in order] == expected
    assert lcp_array.tolist() == [
        len(commonprefix(pair)) for pair in zip([b""] + expected, expected)
    ]


@pytest.mark.parametrize(
    ("width", "crowd", "sizing"),
    [
        (50, 4096, BlockConfig()),
        (50, 5, LARGE_SCALE_SIZING),
        (7, 40, LARGE_SCALE_SIZING),
    ],
)
def test_removed_bytes_match_brute_force(spark, width, crowd, sizing):
    rng = random.Random(6)
    passage = prose(rng, 120)
    texts = [apply_random_edits(rng, passage, rng.randrange(12)) for _ in range(20)]
    for _ in range(120):
        start = rng.randrange(300)
        texts.append(
            prose(rng, 3) + passage[start : start + rng.randrange(46, 56)] + "|"
        )
    texts += ["".join(rng.choices("a\0", [9, 1], k=400)) for _ in range(20)]
    texts += [
        "é" * 24,
        "é" * 25,
        "é" * 40,
        "ab" * 500,
        passage[:25],
        passage[25:50],
        *EDGE_CASE_TEXTS,
    ]
    docs = numbered(texts)
    docs += [min(docs), (None, passage), (-99, "z" * 60), (-99, "z" * 70)]

    result_df = drop_repeated_substrings(
        make_documents_df(spark, docs), width, crowd, sizing
    )
    assert collect_sorted_rows(
        result_df, *COLUMNS
    ) == brute_force.deduplicate_substrings(docs, width)


def test_very_long_texts_are_compared_in_full_and_shuffled_once(spark):
    rng = random.Random(7)
    long_text = prose(rng, 100_000)
    docs = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 5000)),
        (3, "a" * 300_000),
        (4, "a" * 200_000),
    ]
    result_df = drop_repeated_substrings(make_documents_df(spark, docs))
    assert collect_sorted_rows(
        result_df, *COLUMNS
    ) == brute_force.deduplicate_substrings(docs, 50)
    result_df.collect()
    assert physical_plan(result_df).count("ReusedExchange") >= 2
