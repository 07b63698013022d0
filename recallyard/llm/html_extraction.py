"""Extract the main text of web pages by classifying text blocks with a decision tree.

Following Kohlschuetter et al., "Boilerplate Detection using Shallow Text Features" (2010), the
features include the word count and link density of each block and its neighbours. The surrounding
markup is also used, since those features alone cannot distinguish user comments from paragraphs.
"""

import math
from collections.abc import Iterable
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from recallyard.llm.batches import annotate
from recallyard.llm.labelled_pages import generate_example_pages
from recallyard.llm.learners import Tree, fit_decision_tree
from recallyard.llm.page_blocks import extract_block_features, parse_text_blocks

_TREE_DEPTH = 8

# Minimum fraction of labelled blocks per leaf, to prevent overfitting.
_MIN_LEAF_FRACTION = 0.002


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add `text` (the content blocks of `html`, joined by newlines) and `n_chars`.

    Pages that are null, empty or have no content yield an empty string. Malformed HTML is parsed
    on a best-effort basis. The default tree is trained on `generate_example_pages`. No shuffle is
    required.
    """
    tree = tree or default_block_tree()

    def extract_batch(batch: pa.RecordBatch) -> tuple[list[str], list[int]]:
        texts = extract_main_text_batch(batch["html"].to_pylist(), tree)
        return texts, [len(text) for text in texts]

    return annotate(pages, extract_batch, "text string, n_chars bigint", text="html")


def train_block_tree(labelled_pages: DataFrame, max_pages: int = 1000) -> Tree:
    """Fit a block classifier on up to `max_pages` rows of `html` and `main_text`, sampled by hash.

    A block is labelled as content if it equals a line of `main_text`. Null is treated as empty.
    """
    sample = (
        labelled_pages.select("html", "main_text")
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    return _fit(sample.collect())


@cache
def default_block_tree() -> Tree:
    return _fit(generate_example_pages())


def extract_main_text_batch(pages: list[str | None], tree: Tree) -> list[str]:
    """Return the main text of each HTML page in a batch."""
    blocks_per_page = [parse_text_blocks(html or "") for html in pages]
    is_content = (
        tree.predict(
            np.vstack([extract_block_features(blocks) for blocks in blocks_per_page])
        )
        >= 0.5
    )
    masks = np.split(is_content, np.cumsum([len(blocks) for blocks in blocks_per_page]))
    return [
        "\n".join(block.text for block in compress(*page))
        for page in zip(blocks_per_page, masks)
    ]


def _fit(pages: Iterable[tuple[str | None, str | None]]) -> Tree:
    features, labels = [], []
    for html, main_text in pages:
        blocks, content_lines = parse_text_blocks(html or ""), set(
            (main_text or "").split("\n")
        )
        features.append(extract_block_features(blocks))
        labels += [block.text in content_lines for block in blocks]
    if not labels:
        raise ValueError("The labelled pages hold no text to learn from")
    min_rows = math.ceil(_MIN_LEAF_FRACTION * len(labels))
    return fit_decision_tree(
        np.vstack(features), np.array(labels), _TREE_DEPTH, min_rows
    )
