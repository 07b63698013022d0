"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a word-level suffix automaton, which is broadcast so that the corpus
is never shuffled. A benchmark too large for one automaton is split into shards. A Bloom filter of
all its n-grams then rules out most documents, and only the remaining candidates are scanned against
each shard. The corpus is read twice in that case, regardless of the number of shards.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length, pmod, xxhash64

from recallyard.llm.automaton import ROOT, SuffixAutomaton
from recallyard.llm.batches import annotate, find_sorted
from recallyard.llm.window_filter import WindowFilter
from recallyard.llm.words import NOT_ALPHANUMERIC, Texts, Words
from recallyard.sources.scratch import materialize, materialize_measuring

_RESULT_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, "
    "hit_spans array<struct<start: int, end: int>>, clean_text string"
)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = 2 << 20,
    filter_bytes: int = 128 << 20,
) -> DataFrame:
    """Find passages that documents share with benchmark `items` (`item_id`, `text`).

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. A shared
    passage is a hit if it has at least `min_words` words or covers at least the fraction
    `min_coverage` of its item's words.

    Adds `n_words`, `n_hit` (words in hits), `longest_match` (in words, 0 without a hit), `item_ids`
    (distinct, sorted as strings), `hit_spans` (word offsets, end-exclusive), `clean_text` (the
    text with hits removed) and `contaminated`. Items with no words never match. Items with a null
    ID produce hits but are omitted from `item_ids`. For matches shorter than `min_words`,
    `longest_match` counts only the words required for the hit.

    Each task holds one automaton built from about `automaton_bytes` of items, or a Bloom filter of
    at most `filter_bytes`. Neither setting affects the result.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A hit needs at least one word, and a coverage above 0 and up to 1"
        )
    benchmark = _Benchmark(items, min_words, min_coverage, automaton_bytes)
    if benchmark.shares == 1:
        return benchmark.search(docs)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        benchmark.window_filter(filter_bytes)
    )
    prefiltered = annotate(
        docs,
        partial(_prefilter_batch, bloom_filter),
        f"{_RESULT_SCHEMA}, contaminated boolean",
    )
    candidates = materialize(
        prefiltered.filter("contaminated").drop("clean_text", "contaminated")
    )
    return prefiltered.filter("NOT contaminated").union(benchmark.search(candidates))


class _Benchmark:
    """Deduplicated benchmark items, hash-partitioned into shards that each fit one automaton."""

    def __init__(
        self, items: DataFrame, min_words: int, min_coverage: float, shard_bytes: int
    ):
        self._min_words = min_words
        self._min_coverage = min_coverage
        self._items, metrics = materialize_measuring(
            items.select(
                col("item_id").cast("string"), col("text").cast("string")
            ).distinct(),
            size=F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1),
        )
        self._size = metrics["size"] or 0
        self.shares = self._size // shard_bytes + 1

    def search(self, docs: DataFrame) -> DataFrame:
        """Scan documents against each shard's automaton, accumulating hits."""
        for shard in range(self.shares):
            index = _ItemIndex(*self._share(shard), self._min_words)
            index = docs.sparkSession.sparkContext.broadcast(index)
            docs = materialize(docs.drop("clean_text")) if shard else docs
            docs = annotate(
                docs, partial(_scan_batch, index, shard > 0), _RESULT_SCHEMA
            )
        return docs.withColumn("contaminated", col("n_hit") > 0)

    def window_filter(self, max_bytes: int) -> WindowFilter:
        """Build a Bloom filter of every item's n-grams at its minimum hit length."""
        bloom_filter = WindowFilter(min(self._size, max_bytes))
        for shard in range(self.shares):
            _, words, min_hit_lengths = self._share(shard)
            bloom_filter.add(words, min_hit_lengths)
        return bloom_filter

    def _share(self, shard: int) -> tuple[list[str | None], Words, np.ndarray]:
        """Collect a shard's item IDs, words and per-item minimum hit lengths."""
        shard_id = pmod(xxhash64("item_id", "text"), lit(self.shares))
        items = self._items.filter(shard_id == shard).toArrow()
        words = Words.of(Texts.of(items["text"].combine_chunks()), NOT_ALPHANUMERIC)
        coverage_lengths = np.ceil(self._min_coverage * words.counts).astype(np.int64)
        return (
            items["item_id"].to_pylist(),
            words,
            np.minimum(coverage_lengths, self._min_words),
        )


@dataclass
class _DocumentHits:
    """Accumulated benchmark hits for one document."""

    longest: int = 0
    items: set[str] = field(default_factory=set)
    spans: list[tuple[int, int]] = field(default_factory=list)

    def merged_spans(self) -> list[tuple[int, int]]:
        merged: list[tuple[int, int]] = []
        for start, end in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged


class _ItemIndex:
    """Suffix automaton over benchmark items, with the state of each minimum-length hit marked."""

    def __init__(
        self, item_ids: list, words: Words, min_hit_lengths: np.ndarray, min_words: int
    ):
        self._min_words = min_words
        tokens, self._vocabulary = words.numbered()
        self._pairs = np.unique(words.pairs(tokens)[1])
        sequences = [
            item_tokens.tolist()
            for item_tokens in np.split(tokens, words.offsets[1:-1])
        ]
        self._automaton = SuffixAutomaton(sequences)

        self._shortest_hit_with = np.full(
            len(self._vocabulary), min_hit_lengths.max(initial=0)
        )
        self._marks: dict[int, dict[int, set[str]]] = defaultdict(dict)
        for item_id, sequence, min_length in zip(
            item_ids, sequences, min_hit_lengths.tolist()
        ):
            np.minimum.at(self._shortest_hit_with, sequence, min_length)
            for state in self._states_of_windows(sequence, min_length):
                self._marks[state].setdefault(min_length, set()).update(
                    {item_id} - {None}
                )

        links = self._automaton.links
        depths = self._automaton.depths
        self._nearest_mark = [ROOT] * len(links)
        for state in sorted(range(1, len(links)), key=depths.__getitem__):
            marked_ancestor = self._nearest_mark[links[state]]
            self._nearest_mark[state] = (
                state if state in self._marks else marked_ancestor
            )

    def _states_of_windows(self, sequence: list[int], length: int) -> Iterator[int]:
        for start in range(len(sequence) - length + 1 if sequence else 0):
            *_, (state, _) = self._automaton.matches(sequence[start : start + length])
            yield state

    def search(self, words: Words, doc_hits: list[_DocumentHits]) -> None:
        """Scan a batch of documents and update `doc_hits` in place."""
        tokens = words.numbered_by(self._vocabulary)
        links = self._automaton.links
        for row, start, end in self._stretches(words, tokens):
            hits, seen_marks = doc_hits[row], set()
            matches = self._automaton.matches(tokens[start:end].tolist())
            for match_end, (state, length) in enumerate(
                matches, start + 1 - int(words.offsets[row])
            ):
                while (state := self._nearest_mark[state]) != ROOT:
                    for min_length, item_ids in self._marks[state].items():
                        if min_length <= length:
                            # Below `min_words`, the match length may come from an item with no hit.
                            hit_length = (
                                length if length >= self._min_words else min_length
                            )
                            hits.longest = max(hits.longest, hit_length)
                            hits.spans.append((match_end - min_length, match_end))
                            if (state, min_length) not in seen_marks:
                                seen_marks.add((state, min_length))
                                hits.items |= item_ids
                    state = links[state]

    def _stretches(
        self, words: Words, tokens: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return `(row, start, end)` for each token segment long enough to contain a hit.

        Matching restarts at any bigram that appears in no item. Splitting there preserves all
        matches and lets the automaton skip the short segments that make up most text.
        """
        bigram_starts, bigrams = words.pairs(tokens)
        is_continuation = np.zeros(len(tokens), bool)
        is_continuation[bigram_starts[find_sorted(self._pairs, bigrams) >= 0] + 1] = (
            True
        )
        known_positions = np.flatnonzero(tokens >= 0)
        segment_offsets = np.flatnonzero(~is_continuation[known_positions])
        lengths = np.diff(segment_offsets, append=len(known_positions))
        is_candidate = lengths >= np.minimum.reduceat(
            self._shortest_hit_with[tokens[known_positions]], segment_offsets
        )
        starts = known_positions[segment_offsets[is_candidate]]
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        return zip(
            rows.tolist(), starts.tolist(), (starts + lengths[is_candidate]).tolist()
        )


def _prefilter_batch(windows: Broadcast, rows: pa.RecordBatch) -> tuple:
    """Return no-hit result columns, plus a Bloom filter flag for documents that may have a hit."""
    texts = Texts.of(rows["text"])
    words = Words.of(texts, NOT_ALPHANUMERIC)
    return *_report(
        texts, words, [_DocumentHits()] * len(rows)
    ), windows.value.suspects(words)


def _scan_batch(index: Broadcast, resume: bool, rows: pa.RecordBatch) -> tuple:
    texts = Texts.of(rows["text"])
    words = Words.of(texts, NOT_ALPHANUMERIC)
    doc_hits = (
        _read_previous_hits(rows)
        if resume
        else [_DocumentHits() for _ in range(len(rows))]
    )
    index.value.search(words, doc_hits)
    return _report(texts, words, doc_hits)


def _report(texts: Texts, words: Words, doc_hits: list[_DocumentHits]) -> tuple:
    spans_per_doc = [hits.merged_spans() for hits in doc_hits]
    return (
        words.counts,
        [sum(end - start for start, end in spans) for spans in spans_per_doc],
        [hits.longest for hits in doc_hits],
        [sorted(hits.items) for hits in doc_hits],
        spans_per_doc,
        [
            _remove_spans(texts, words, row, spans)
            for row, spans in enumerate(spans_per_doc)
        ],
    )


def _read_previous_hits(rows: pa.RecordBatch) -> list[_DocumentHits]:
    columns = (
        rows[name].to_pylist() for name in ("longest_match", "item_ids", "hit_spans")
    )
    return [
        _DocumentHits(
            longest, set(item_ids), [(span["start"], span["end"]) for span in spans]
        )
        for longest, item_ids, spans in zip(*columns)
    ]


def _remove_spans(
    texts: Texts, words: Words, row: int, spans: list[tuple[int, int]]
) -> bytes:
    word_offset = words.offsets[row]
    keep_starts = [
        texts.offsets[row],
        *(words.ends[word_offset + end - 1] for _, end in spans),
    ]
    keep_ends = [
        *(words.starts[word_offset + start] for start, _ in spans),
        texts.offsets[row + 1],
    ]
    return b"".join(texts.data[start:end] for start, end in zip(keep_starts, keep_ends))
