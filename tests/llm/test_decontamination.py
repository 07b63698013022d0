import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from recallyard.llm.automaton import SuffixAutomaton
from recallyard.llm.decontamination import decontaminate
from recallyard.llm.window_filter import WindowFilter
from recallyard.llm.words import WHITE_SPACE, Texts, Words
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    numbered,
    prose,
    collect_sorted_rows,
)
from tests.support import make_df, physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(items, stream):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n or any(stream[end - n : end] in i for i in items)
        )
        for end in range(1, len(stream) + 1)
    ]
    assert [length for _, length in automaton.matches(stream.encode())] == expected


@pytest.mark.parametrize(
    ("min_words", "min_coverage", "automaton_bytes"), [(10, 1.0, 10**6), (5, 0.5, 300)]
)
def test_hits_match_brute_force(spark, min_words, min_coverage, automaton_bytes):
    rng = random.Random(1)
    items = numbered(
        [prose(rng, n_words, 4) for n_words in (3, 6, 9, 10, 11, 40, 60)]
        + EDGE_CASE_TEXTS
    )
    items += [items[5], (None, "solo"), (7000, items[6][1])]
    texts = [prose(rng, rng.randrange(200), 5) for _ in range(40)]
    texts += [
        f"a, {(text or '').upper()}; Solo!" for _, text in items
    ] + EDGE_CASE_TEXTS
    docs = numbered([*texts, prose(rng, 200_000, 5)])

    result_df = decontaminate(
        make_documents_df(spark, docs),
        make_df(spark, ITEMS_SCHEMA, items),
        min_words,
        min_coverage,
        automaton_bytes,
    )
    expected = brute_force.find_benchmark_hits(docs, items, min_words, min_coverage)
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def make_words(texts):
    return Words.of(Texts.of(pa.array(map(" ".join, texts), pa.string())), WHITE_SPACE)


@given(
    st.lists(st.tuples(st.text("abc", max_size=8), st.integers(1, 5)), max_size=4),
    st.lists(st.text("abcd", max_size=12), max_size=6),
)
def test_large_filter_flags_only_texts_with_matching_window(items, texts):
    window_filter = WindowFilter(1 << 16)
    window_filter.add(
        make_words(item for item, _ in items), np.array([n for _, n in items], np.int64)
    )
    windows = {
        item[start : start + n]
        for item, n in items
        for start in range(len(item) - n + 1)
    }
    expected = [any(window in text for window in windows) for text in texts]
    assert window_filter.suspects(make_words(texts)).tolist() == expected


@pytest.mark.parametrize(("filter_bytes", "set_aside"), [(10**6, 2), (1, 52)])
def test_sharded_automata_scan_only_candidate_documents(spark, filter_bytes, set_aside):
    rng = random.Random(2)
    passages = [prose(rng, 30) for _ in range(6)]
    texts = [prose(rng, 100) for _ in range(50)] + [
        passages[0],
        " and ".join(passages),
        None,
    ]
    items_df = make_df(spark, ITEMS_SCHEMA, list(enumerate(passages)) * 20)
    schema = "doc_id bigint, text string, Contaminated string, n_hit string, `a.b` int"
    docs_df = make_df(
        spark, schema, [(*doc, "own", "own", 7) for doc in numbered(texts)]
    )

    unsharded_df = decontaminate(docs_df, items_df)
    sharded_df = decontaminate(
        docs_df, items_df, automaton_bytes=400, filter_bytes=filter_bytes
    )
    columns = [f"`{name}`" for name in unsharded_df.columns]
    assert collect_sorted_rows(sharded_df, *columns) == collect_sorted_rows(
        unsharded_df, *columns
    )
    assert spark.read.parquet(*sharded_df.inputFiles()).count() == set_aside


def test_hits_are_removed_and_never_span_documents(spark):
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "what is the capital of Peru")])
    docs = [
        (1, "Quiz: WHAT is  the capital? Lima."),
        (2, "what is"),
        (3, "the capital"),
    ]
    result_df = decontaminate(
        make_df(spark, "doc_id bigint, text string", docs), items_df, min_words=3
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "longest_match", "hit_spans", "clean_text"
    ) == [
        (1, 4, [{"start": 1, "end": 5}], "Quiz: ? Lima."),
        (2, 0, [], "what is"),
        (3, 0, [], "the capital"),
    ]
    assert "Exchange" not in physical_plan(result_df)


def test_empty_benchmark_produces_no_hits(spark):
    result_df = decontaminate(
        make_documents_df(spark, [(1, "some words")]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df, "n_words", "contaminated", "clean_text") == [
        (2, False, "some words")
    ]


def test_longest_match_ignores_items_below_hit_threshold(spark):
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "c d"), (2, "a b c d e f")])
    result_df = decontaminate(make_documents_df(spark, [(1, "a b c d x")]), items_df)
    assert collect_sorted_rows(result_df, "item_ids", "longest_match") == [(["1"], 2)]
