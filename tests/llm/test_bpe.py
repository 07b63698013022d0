import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from recallyard.llm.bpe import decode_tokens, encode_texts
from recallyard.llm.queries import get_multilingual_rank_path
from recallyard.llm.splitting import SPLIT_PATTERN, split_texts
from recallyard.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    numbered,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import make_df


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=80),
    st.text("ab", max_size=3),
)
def test_tree_reduction_matches_reference_bpe_for_any_ranks(tokens, text, suffix):
    text += suffix * 60
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    reference = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert Vocabulary(ranks).encode([text])[0].tolist() == reference.encode_ordinary(
        text
    )


@pytest.mark.parametrize("packed", [False, True])
def test_encoding_matches_tiktoken_and_round_trips(spark, packed):
    rng = random.Random(3)
    rank_path = get_multilingual_rank_path()
    texts = [
        "It's 12,345  spaces \n\n don't <|endoftext|> ",
        "a" * 20_001,
        "b" + "a" * 100_000,
        " " + "-" * 5001,
        " " * 3001,
        "".join(rng.choices("theionar", k=20_000)),
        "".join(f"a{chr(code)}1 {chr(code)} " for code in range(0x800)),
        prose(rng, 200_000),
    ]
    docs = numbered(texts + EDGE_CASE_TEXTS)
    encoded_df = encode_texts(make_documents_df(spark, docs), rank_path, packed=packed)
    actual = collect_sorted_rows(
        decode_tokens(encoded_df, rank_path),
        "doc_id",
        "token_ids",
        "n_tokens",
        "decoded",
    )

    reference = brute_force.build_reference_tokenizer(rank_path)
    for (_, text), (_, ids, count, decoded) in zip(
        sort_rows(docs), actual, strict=True
    ):
        expected = reference.encode_ordinary(text or "")
        assert (unpack_token_ids(ids) if packed else ids, count) == (
            expected,
            len(expected),
        )
        assert decoded == (text or "").encode()


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark):
    null_ids_df = make_df(spark, "token_ids array<int>", [(None,)])
    assert collect_sorted_rows(
        decode_tokens(null_ids_df, get_multilingual_rank_path()), "decoded"
    ) == [(b"",)]
    with pytest.raises(KeyError):
        load_vocabulary(Path(get_multilingual_rank_path()).read_bytes()).decode([10**6])


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


TRICKY_TEXTS = st.text("''  strevmldS1.\n\x1c\x85\xa0 é٣語😀", max_size=30)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.none() | TRICKY_TEXTS | st.text(max_size=10), max_size=6),
    st.sampled_from([SPLIT_PATTERN, r"\S+"]),
)
def test_split_texts_matches_regex_findall(texts, pattern):
    pieces, counts = split_texts(pa.array(texts, pa.string()), pattern)
    expected = [regex.findall(pattern, text or "") for text in texts]
    assert pieces.to_pylist() == [
        piece.encode() for matches in expected for piece in matches
    ]
    assert counts.tolist() == [len(matches) for matches in expected]


def test_default_split_avoids_per_piece_object_allocation():
    texts = pa.array([" ab" * 100_000])
    tracemalloc.start()
    pieces, _ = split_texts(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(pieces) == 100_000 and peak_bytes < 40 * len(pieces)
