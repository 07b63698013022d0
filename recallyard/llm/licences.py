"""Detect each file's licence from its own notice, or else from the nearest ancestor licence file.

The full text is scanned for passages that match the templates, so headers, footers and licence
files are all detected the same way, regardless of comment markers and line breaks. Each passage is
encoded as a sparse TF-IDF vector of unigrams and bigrams, and assigned to the template with the
highest cosine similarity. IDF is computed from the templates, so a file's result does not depend
on which other files are scanned with it.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
)

from recallyard.llm.batches import annotate, changes, find_sorted, concat_ranges
from recallyard.llm.licence_templates import RIGHTS_RESERVED, default_templates
from recallyard.llm.words import NOT_ALPHANUMERIC, Texts, Words
from recallyard.operators.joins import join_dimension
from recallyard.sources.scratch import materialize

LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)

MAX_TEMPLATE_BYTES = 16 << 20

# A passage ends after this many consecutive words without a template bigram.
_GAP_WORDS = 4
_PASSAGE_BATCH_SIZE = 1024


def detect_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Add each text's `licence` and `licence_score` (cosine similarity), or nulls if none matches.

    `templates` are (identifier, text) pairs. If a text has several licences, the highest score
    wins, with ties broken by position; any licence takes precedence over a rights-reserved notice.
    `all_licences` lists every match, sorted, so a permissive licence cannot mask a restrictive one.
    A licence without a template may be misclassified as a similar one, so add a template for each
    licence you need to distinguish.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        _TemplateIndex(default_templates() if templates is None else templates)
    )
    return annotate(
        docs,
        lambda batch: index.value.best_matches(batch["text"], min_cosine),
        "licence string, licence_score double, all_licences array<string>",
    )


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Resolve the effective licence for each row of `files` (`doc_id`, `path`, `text`).

    Returns only `doc_id`, `path`, `licence`, `licence_score`, `licence_path` (the declaring file),
    `inherited` and `all_licences`, for each input row. A licence file that matches no template
    still stops the ancestor lookup and leaves the licence null. If a folder has several licence
    files, the highest score wins, then the greatest path, and `all_licences` is their union. Files
    with a null path are excluded from inheritance in both directions.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    detected = materialize(
        detect_licences(files.select("doc_id", "path", "text"), templates, min_cosine)
        .drop("text")
        .withColumn("path", col("path").cast("string"))
        .withColumn(
            "folder", F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
        )
        .withColumn(
            "governs", try_element_at(path_parts, lit(-1)).rlike(LICENCE_FILE_PATTERN)
        )
    )
    licence_match = struct(
        "licence_score", col("path").alias("licence_path"), "licence"
    )
    folder_licences = (
        detected.where("governs")
        .withColumn("each", explode_outer("all_licences"))
        .groupBy(col("folder").alias("ancestor"))
        .agg(
            F.max(licence_match).alias("best"),
            sort_array(collect_set("each")).alias("every"),
        )
        .select("ancestor", struct("best", "every").alias("above"))
    )
    ancestors = (
        detected.where("folder IS NOT NULL")
        .select("folder")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size("folder"))))
        .withColumn("ancestor", F.slice("folder", 1, col("depth")))
    )
    nearest_licences = (
        join_dimension(ancestors, folder_licences, ["ancestor"])
        .groupBy("folder")
        .agg(max_by("above", "depth").alias("above"))
    )

    has_own_licence = col("licence").isNotNull() | col("governs").eqNullSafe(True)
    own_licence = struct(
        licence_match.alias("best"), col("all_licences").alias("every")
    )
    return (
        join_dimension(detected, nearest_licences, ["folder"], "left")
        .withColumn("found", when(has_own_licence, own_licence).otherwise(col("above")))
        .select(
            "doc_id",
            "path",
            "found.best.licence",
            "found.best.licence_score",
            "found.best.licence_path",
            (~has_own_licence & col("above").isNotNull()).alias("inherited"),
            coalesce("found.every", array()).alias("all_licences"),
        )
    )


class _TemplateIndex:
    """Inverted index from each term to its templates and L2-normalized TF-IDF weights."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        texts = Texts.of(pa.array([text for _, text in templates], pa.string()))
        if not 0 < len(texts.data) <= MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"The templates must hold from 1 to {MAX_TEMPLATE_BYTES} bytes"
            )
        self._licences = np.array([licence for licence, _ in templates], object)
        words = Words.of(texts, NOT_ALPHANUMERIC)
        word_ids, self._vocabulary = words.numbered()
        self._pairs = np.unique(words.pairs(word_ids)[1])
        self._term_count = len(self._vocabulary) + len(self._pairs)

        bigram_ids = self._pair_terms(words, word_ids)
        template_ids, term_ids, counts = self._count(
            word_ids, bigram_ids, words.offsets[:-1], words.counts
        )
        licences, licence_ids = np.unique(self._licences, return_inverse=True)
        licence_terms = (
            np.unique(licence_ids[template_ids] * self._term_count + term_ids)
            % self._term_count
        )
        self._rarity = 1 + np.log(len(licences) / np.bincount(licence_terms))

        weights = (1 + np.log(counts)) * self._rarity[term_ids]
        weights /= np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        term_order = np.argsort(term_ids, kind="stable")
        self._templates = template_ids[term_order]
        self._weights = weights[term_order]
        self._list_starts = np.searchsorted(
            term_ids[term_order], np.arange(self._term_count + 1)
        )

    def best_matches(
        self, texts: pa.Array, min_cosine: float
    ) -> tuple[np.ndarray, pa.Array, list]:
        """Return each text's best licence match, its cosine similarity and all matched licences."""
        words = Words.of(Texts.of(texts), NOT_ALPHANUMERIC)
        word_ids = words.numbered_by(self._vocabulary)
        bigram_ids = self._pair_terms(words, word_ids)
        rows, starts, lengths = _find_candidate_passages(
            words, np.flatnonzero(bigram_ids >= 0)
        )

        best_templates = np.zeros(len(rows), np.int64)
        cosines = np.zeros(len(rows))
        for offset in range(0, len(rows), _PASSAGE_BATCH_SIZE):
            batch = slice(offset, offset + _PASSAGE_BATCH_SIZE)
            matrix = self._cosines(word_ids, bigram_ids, starts[batch], lengths[batch])
            best_templates[batch], cosines[batch] = matrix.argmax(axis=1), matrix.max(
                axis=1
            )

        matches = np.flatnonzero(cosines >= min_cosine)
        is_rights_reserved = self._licences[best_templates[matches]] == RIGHTS_RESERVED
        ranked = matches[
            np.lexsort([-cosines[matches], is_rights_reserved, rows[matches]])
        ]
        best = ranked[changes(rows[ranked])]
        licences = np.full(len(texts), None)
        scores = np.full(len(texts), np.nan)
        licences[rows[best]], scores[rows[best]] = (
            self._licences[best_templates[best]],
            cosines[best],
        )
        all_licences = [set() for _ in range(len(texts))]
        for row, licence in zip(
            rows[matches].tolist(), self._licences[best_templates[matches]]
        ):
            all_licences[row].add(licence)
        return (
            licences,
            pa.array(scores, from_pandas=True),
            list(map(sorted, all_licences)),
        )

    def _pair_terms(self, words: Words, word_ids: np.ndarray) -> np.ndarray:
        """Return the term id of the bigram starting at each word, or -1 if none is indexed."""
        starts, bigrams = words.pairs(word_ids)
        indices = find_sorted(self._pairs, bigrams)
        term_ids = np.full(len(word_ids), -1)
        term_ids[starts[indices >= 0]] = len(self._vocabulary) + indices[indices >= 0]
        return term_ids

    def _count(
        self,
        word_ids: np.ndarray,
        bigram_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count in-vocabulary terms per passage, returning passage ids, term ids and counts."""
        keys = []
        for term_ids, sizes in (
            (word_ids, lengths),
            (bigram_ids, np.maximum(lengths - 1, 0)),
        ):
            passage_terms = term_ids[concat_ranges(starts, sizes)]
            passage_ids = np.repeat(np.arange(len(sizes)), sizes)
            keys.append(
                (passage_ids * self._term_count + passage_terms)[passage_terms >= 0]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return *np.divmod(unique_keys, self._term_count), counts

    def _cosines(
        self,
        word_ids: np.ndarray,
        bigram_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the passage-by-template cosine matrix. Out-of-vocabulary terms have weight 1."""
        passage_ids, term_ids, counts = self._count(
            word_ids, bigram_ids, starts, lengths
        )
        weights = (1 + np.log(counts)) * self._rarity[term_ids]
        oov_counts = 2 * lengths - 1 - np.bincount(passage_ids, counts)
        weights /= np.sqrt(np.bincount(passage_ids, weights**2) + oov_counts)[
            passage_ids
        ]

        posting_counts = np.diff(self._list_starts)[term_ids]
        n_templates = len(self._licences)
        postings = concat_ranges(self._list_starts[term_ids], posting_counts)
        flat_indices = (
            np.repeat(passage_ids, posting_counts) * n_templates
            + self._templates[postings]
        )
        products = np.repeat(weights, posting_counts) * self._weights[postings]
        return (
            np.bincount(flat_indices, products, len(starts) * n_templates)
            .reshape(-1, n_templates)
            .round(9)
        )


def _find_candidate_passages(
    words: Words, bigram_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start position and length of each cluster of two or more template bigrams."""
    rows = np.searchsorted(words.offsets, bigram_positions, side="right") - 1
    is_start = changes(rows)
    is_start[1:] |= np.diff(bigram_positions) > _GAP_WORDS
    first_positions = bigram_positions[is_start]
    last_positions = bigram_positions[np.roll(is_start, -1)]
    has_multiple = last_positions > first_positions
    return (
        rows[is_start][has_multiple],
        first_positions[has_multiple],
        (last_positions - first_positions + 2)[has_multiple],
    )
