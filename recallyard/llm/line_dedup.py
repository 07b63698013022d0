"""Deduplicate lines shared by many documents, such as menus, notices and signatures.

Two Bloom filters, for hashes seen once and seen twice, rule out the vast majority of lines, which
occur only once. The filters are sharded by hash and stay on the executors, so they scale with the
corpus and are never broadcast. Only candidate duplicates are shuffled by their text, once per
block, to compute exact counts and select the first occurrence.
"""

from collections import defaultdict
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct
from xxhash import xxh3_64_intdigest

from recallyard.llm.batches import mix64
from recallyard.llm.blocks import (
    MAX_ID,
    MESSAGE_SCHEMA,
    Block,
    BlockedCorpus,
    ShuffleChannel,
    BlockConfig,
    group_by_block,
)

_BITS_PER_HASH = 16
_NUM_PROBES = 5
_HASH_BATCH_SIZE = 4096


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = True,
    sizing: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Add `n_lines`, `n_dropped` and `clean_text`, the text with frequently repeated lines removed.

    Text is split on line feeds; a null or empty text counts as one empty line. The deduplication
    key is the line with ASCII whitespace trimmed and A-Z lowercased. A line is dropped if its key
    has at least `min_length` code points and occurs in at least `min_documents` documents. With
    `keep_first`, the first occurrence in the document with the smallest id is retained.

    Rows that share an id count as one document, and only one of them retains a first occurrence.
    Rows with a null id count as separate documents and sort last.
    """
    if min_documents < 2:
        raise ValueError("A line is repeated only if it is in two documents or more")
    blocks = BlockedCorpus(docs, sizing, whole_ids=True)
    hash_channel = blocks.channel(hash=pa.uint64(), twice=pa.bool_())
    candidate_channel = blocks.channel(hash=pa.uint64())

    shards = hash_channel.deliver(
        blocks.scan(partial(_emit_line_hashes, hash_channel), MESSAGE_SCHEMA)
    )
    candidate_messages = shards.applyInArrow(
        lambda key, messages: _find_candidate_hashes(
            candidate_channel, key[0].as_py(), hash_channel.unpack(messages)
        ),
        MESSAGE_SCHEMA,
    )
    candidate_lines = blocks.revisit(
        candidate_channel.deliver(candidate_messages),
        lambda block, messages: _count_candidate_lines(
            block, candidate_channel.unpack(messages)
        ),
        "block int, key binary, documents bigint, first_id bigint",
    )

    key_window = Window.partitionBy("key")
    first_block = F.min(struct("first_id", "block")).over(key_window)["block"]
    confirmed = (
        candidate_lines.filter(length(col("key").cast("string")) >= min_length)
        .withColumn("documents", F.sum("documents").over(key_window))
        .withColumn("spare_one", lit(keep_first) & (col("block") == first_block))
        .filter(col("documents") >= min_documents)
        .select("block", "key", "spare_one")
    )
    added_schema = "n_lines bigint, n_dropped bigint, clean_text string"
    return blocks.annotate(
        group_by_block(confirmed, blocks.count), _remove_lines, added_schema
    )


class BloomFilter:
    """Blocked Bloom filter for 64-bit hashes (one word per hash). May return false positives."""

    def __init__(self, capacity: int):
        self._words = np.zeros(capacity * _BITS_PER_HASH // 64 + 1, np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self._words, *self._places(hashes))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = self._places(hashes)
        return self._words[word_indices] & masks == masks

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        masks = np.zeros(len(hashes), np.uint64)
        for probe in range(_NUM_PROBES):
            masks |= np.uint64(1) << (hashes >> (58 - 6 * probe) & 63)
        return (mix64(hashes) % len(self._words)).astype(np.int64), masks


def _split_lines(block: Block) -> list[list[bytes]]:
    return [
        (text or b"").split(b"\n")
        for text in block.rows["text"].cast(pa.binary()).to_pylist()
    ]


def _normalize_line(line: bytes) -> bytes:
    return line.strip().lower()


def _emit_line_hashes(sightings: ShuffleChannel, block: Block) -> pa.Table:
    keys = map(_normalize_line, chain.from_iterable(_split_lines(block)))
    hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64)
    hashes, counts = np.unique(hashes, return_counts=True)
    return sightings.pack(
        block.number, sightings.shard_of(hashes), hash=hashes, twice=counts > 1
    )


def _find_candidate_hashes(
    candidate_channel: ShuffleChannel, shard: int, sightings: pa.Table
) -> pa.Table:
    """Build one shard of both Bloom filters and send each block its candidate duplicate hashes."""
    hashes = sightings["hash"].to_numpy()
    repeats_in_block = sightings["twice"].to_numpy()
    seen_once = BloomFilter(len(hashes))
    seen_twice = BloomFilter(len(hashes))
    seen_twice.add(hashes[repeats_in_block])
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch_hashes, counts = np.unique(
            hashes[start : start + _HASH_BATCH_SIZE], return_counts=True
        )
        seen_twice.add(batch_hashes[(counts > 1) | seen_once.may_hold(batch_hashes)])
        seen_once.add(batch_hashes)
    is_candidate = seen_twice.may_hold(hashes)
    return candidate_channel.pack(
        shard, sightings["sender"].to_numpy()[is_candidate], hash=hashes[is_candidate]
    )


def _count_candidate_lines(block: Block, candidates: pa.Table) -> pa.Table:
    """Return the document count and smallest document id for each candidate key in a block."""
    candidate_hashes = set(candidates["hash"].to_numpy().tolist())
    docs_by_key = defaultdict(set)
    for row, (doc_id, lines) in enumerate(zip(block.ids.tolist(), _split_lines(block))):
        doc_key = (doc_id, row if doc_id == MAX_ID else 0)
        for key in map(_normalize_line, lines):
            if xxh3_64_intdigest(key) in candidate_hashes:
                docs_by_key[key].add(doc_key)
    return pa.table(
        {
            "block": np.full(len(docs_by_key), block.number, np.int32),
            "key": pa.array(list(docs_by_key), pa.binary()),
            "documents": pa.array(
                [len(doc_keys) for doc_keys in docs_by_key.values()], pa.int64()
            ),
            "first_id": pa.array(
                [min(doc_keys)[0] for doc_keys in docs_by_key.values()], pa.int64()
            ),
        }
    )


def _remove_lines(block: Block, confirmed: pa.Table) -> tuple[list, list, list]:
    keep_next_by_key = dict(
        zip(confirmed["key"].to_pylist(), confirmed["spare_one"].to_pylist())
    )
    n_lines, n_dropped, clean_texts = [], [], []
    for lines in _split_lines(block):
        retained_lines = []
        for line, key in zip(lines, map(_normalize_line, lines)):
            if key not in keep_next_by_key:
                retained_lines.append(line)
            elif keep_next_by_key[key]:
                retained_lines.append(line)
                keep_next_by_key[key] = False
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(retained_lines))
        clean_texts.append(b"\n".join(retained_lines))
    return n_lines, n_dropped, clean_texts
