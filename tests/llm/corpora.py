"""Small synthetic corpora for the tests."""

import random
import string

from recallyard.llm.blocks import BlockConfig
from tests.support import make_df

# Force many small blocks and a multi-stage shuffle to simulate a very large corpus.
LARGE_SCALE_SIZING = BlockConfig(block_bytes=12_000, fan_out=3)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n",
    "A",
    "nul\x00byte\x00",
    "﻿ÄÖÜ İstanbul ß     \x1c \x85 漢字 😀 é",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def prose(rng, num_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def numbered(texts, seed=0):
    """Return (id, text) pairs with unique random ids, which may be negative."""
    return list(
        zip(random.Random(seed).sample(range(-50, 10 * len(texts)), len(texts)), texts)
    )


def make_documents_df(spark, rows):
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def collect_sorted_rows(df, *columns):
    """Collect the selected columns as tuples, sorted deterministically by value."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
