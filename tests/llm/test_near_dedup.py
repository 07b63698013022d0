import random

import numpy as np
import pyarrow as pa
import pytest

from recallyard.llm.blocks import BlockConfig
from recallyard.llm.near_dedup import TILE_BYTES, drop_near_duplicates, near_duplicates
from recallyard.llm.shingles import ShingleSimilarity
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    numbered,
    prose,
    collect_sorted_rows,
)
from tests.support import physical_plan


def make_near_duplicate_corpus():
    """Build a corpus with near-threshold groups, an edit chain, and texts dominated by a shared passage."""
    rng = random.Random(4)
    base_text, other_text, shared_passage = (prose(rng, 300) for _ in range(3))
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(1, 10)) for _ in range(120)
    ]
    texts += [
        apply_random_edits(rng, other_text, rng.randrange(3)) for _ in range(60)
    ] + [other_text.upper()] * 50
    texts += [
        f"{shared_passage} {prose(rng, rng.randrange(10, 70))}" for _ in range(60)
    ]
    edit_chain = [prose(rng, 200)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts += edit_chain + [prose(rng, rng.randrange(12), 3) for _ in range(80)]
    long_text = prose(rng, 30_000)
    docs = numbered(
        [
            *texts,
            long_text,
            apply_random_edits(rng, long_text, 300),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )
    return [
        *docs,
        docs[0],
        (docs[1][0], other_text),
        (None, base_text),
        (None, "on its own"),
    ]


@pytest.mark.parametrize(
    ("shingle_words", "percent", "tile_bytes", "sizing"),
    [
        (5, 80, TILE_BYTES, BlockConfig()),
        (3, 85, 30_000, BlockConfig(block_bytes=150_000, fan_out=3)),
    ],
)
def test_groups_match_brute_force(spark, shingle_words, percent, tile_bytes, sizing):
    docs = make_near_duplicate_corpus()
    similarity = ShingleSimilarity(shingle_words, percent / 100)
    result_df = near_duplicates(
        make_documents_df(spark, docs), similarity, tile_bytes, sizing
    )
    expected = brute_force.group_near_duplicates(docs, shingle_words, percent)
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(1000)]
    texts = pa.array([" ".join(words[:count]) for count in (1000, 850, 849)])
    adjacency = ShingleSimilarity(shingle_words=1, threshold=0.85).links(
        texts, np.arange(3)
    )
    assert adjacency[0].tolist() == [False, True, False]


def test_keeps_one_row_per_group(spark):
    rng = random.Random(5)
    text = prose(rng, 200)
    docs = [
        (2, text),
        (2, text),
        (5, apply_random_edits(rng, text, 1)),
        (None, text),
        (None, "x"),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, docs))
    assert collect_sorted_rows(deduplicated_df, *deduplicated_df.columns) == [
        (2, text),
        (7, None),
        (None, "x"),
    ]


def test_drop_near_duplicates_shuffles_each_join_side_once(spark, as_if_large):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [(1, "a b"), (2, "a b"), (None, "c")])
    )
    assert (
        physical_plan(deduplicated_df).count("Exchange hashpartitioning(identity") == 2
    )
    assert "hashpartitioning(cast(identity" not in physical_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a b"),
        (None, "c"),
    ]
