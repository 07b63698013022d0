"""Partition a corpus into blocks of a few megabytes for line-level and byte-level operators.

Shuffling one Spark row per hash would cost more than shuffling the text itself. Instead, documents
are shuffled into blocks once, and Spark reuses the shuffle output on each pass. Data exchanged
between blocks is pre-aggregated within each block and sent as compressed Arrow messages. Block
numbers also serve as shard numbers for hash-partitioned data.

A row's block and its position in that block are determined by its content, so a task retried after
executor loss emits and resolves the same positions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from recallyard.llm.batches import Widening, changes, find_sorted, ship_library

MESSAGE_SCHEMA = "block int, parcel binary"
EMPTY_MESSAGES = pa.schema({"block": pa.int32(), "parcel": pa.binary()}).empty_table()

# Sentinel for null ids, so that they sort last.
MAX_ID = np.iinfo(np.int64).max

_ROW_OVERHEAD_BYTES = 64
_MIN_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class BlockConfig:
    """Block partitioning settings. They do not affect results.

    A task processes one block of about `block_bytes` of text at a time. A block sends to at most
    `fan_out` others. Beyond that, messages are merged over multiple hops to keep them large.
    """

    block_bytes: int = 8 << 20
    fan_out: int = 512


@dataclass(frozen=True)
class Block:
    """The rows of one block, sorted by document id."""

    number: int
    rows: pa.RecordBatch

    @property
    def ids(self) -> np.ndarray:
        return self.rows["doc_id"].fill_null(MAX_ID).to_numpy()


@dataclass(frozen=True)
class ShuffleChannel:
    """Routes records between `radix ** hops` blocks. Records sent together stay in order."""

    schema: pa.Schema
    radix: int
    hops: int

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.radix**self.hops)).astype(np.int32)

    def pack(self, sender: int, receivers: np.ndarray, **columns) -> pa.Table:
        routing_columns = {
            "sender": np.full(len(receivers), sender),
            "receiver": receivers,
        }
        return self._forward(
            pa.table(columns | routing_columns, self.schema), sender, hop=1
        )

    def unpack(self, messages: pa.Table) -> pa.Table:
        payloads = map(zstandard.decompress, messages["parcel"].to_pylist())
        batches = [
            pa.ipc.read_record_batch(pa.py_buffer(payload), self.schema)
            for payload in payloads
        ]
        return pa.Table.from_batches(batches, self.schema).combine_chunks()

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Shuffle the messages and return them grouped by destination block."""
        num_blocks = self.radix**self.hops
        for hop in range(2, self.hops + 1):
            messages = group_by_block(messages, num_blocks).applyInArrow(
                self._relay(hop), MESSAGE_SCHEMA
            )
        return group_by_block(messages, num_blocks)

    def _relay(self, hop: int) -> Callable:
        return lambda key, messages: self._forward(
            self.unpack(messages), key[0].as_py(), hop
        )

    def _forward(self, records: pa.Table, current_block: int, hop: int) -> pa.Table:
        """Route records to the block whose first `hop` base-`radix` digits match their receiver."""
        if not records.num_rows:
            return EMPTY_MESSAGES
        stride = self.radix ** (self.hops - hop)
        next_blocks = (
            records["receiver"].to_numpy() // stride * stride + current_block % stride
        )
        order = np.argsort(next_blocks, kind="stable")
        (batch,) = records.take(order).combine_chunks().to_batches()
        starts = np.flatnonzero(changes(next_blocks[order]))
        compress = zstandard.ZstdCompressor(level=1).compress
        bounds = pairwise([*starts, len(order)])
        payloads = [
            compress(batch.slice(start, end - start).serialize())
            for start, end in bounds
        ]
        return pa.table(
            [next_blocks[order[starts]], payloads], schema=EMPTY_MESSAGES.schema
        )


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group rows by the `block` column, distributing the blocks evenly across partitions."""
    return df.repartitionById(
        min(num_blocks, _get_shuffle_partitions(df)), "block"
    ).groupBy("block")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class BlockedCorpus:
    """Documents hash-partitioned into blocks by id and text.

    With `whole_ids`, rows with the same non-null id go to the same block regardless of their text.
    """

    def __init__(self, docs: DataFrame, sizing: BlockConfig, whole_ids: bool = False):
        ship_library(docs.sparkSession)
        docs = docs.withColumns(
            {"doc_id": col("doc_id").cast("bigint"), "text": col("text").cast("string")}
        )
        num_rows, text_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
        total_bytes = num_rows * _ROW_OVERHEAD_BYTES + (text_bytes or 0)
        num_partitions = _get_shuffle_partitions(docs)
        min_blocks = max(
            total_bytes // sizing.block_bytes + 1,
            min(num_partitions, total_bytes // _MIN_BLOCK_BYTES),
        )
        self._hops = max(1, math.ceil(math.log(min_blocks, sizing.fan_out)))
        self._radix = math.ceil(min_blocks ** (1 / self._hops))
        self.count = self._radix**self._hops

        self._schema = docs.schema
        text = when(col("doc_id").isNull(), col("text")) if whole_ids else col("text")
        block = (
            pmod(xxhash64("doc_id", text), lit(self.count)).cast("int").alias("block")
        )
        self._grouped = group_by_block(
            docs.select(block, struct("*").alias("row")), self.count
        )

    def channel(self, **columns: pa.DataType) -> ShuffleChannel:
        routing_columns = {"sender": pa.int32(), "receiver": pa.int32()}
        return ShuffleChannel(
            pa.schema(columns | routing_columns), self._radix, self._hops
        )

    def scan(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block and return the combined results."""
        return self._grouped.applyInArrow(
            lambda key, rows: func(_build_block(key, rows)), schema
        )

    def revisit(
        self,
        grouped_messages: GroupedData,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each block with its incoming messages and apply `func` to each pair."""
        cogrouped = self._grouped.cogroup(grouped_messages)
        return cogrouped.applyInArrow(
            lambda key, rows, messages: func(_build_block(key, rows), messages), schema
        )

    def annotate(
        self,
        grouped_messages: GroupedData,
        compute: Callable[[Block, pa.Table], Sequence],
        added_ddl: str,
    ) -> DataFrame:
        """Return the documents with the columns `compute` derives from each block and its messages."""
        projection = Widening.of(self._schema, added_ddl)

        def add_columns(block: Block, messages: pa.Table) -> pa.Table:
            return pa.table(projection.apply(block.rows, compute(block, messages)))

        return self.revisit(grouped_messages, add_columns, projection.schema)


def _build_block(key: tuple, rows: pa.Table) -> Block:
    batch = pa.RecordBatch.from_struct_array(rows["row"].combine_chunks())
    return Block(
        key[0].as_py(), batch.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )


class SharedHashCounter:
    """Counts 64-bit hashes across the corpus and sends each block the totals of its shared hashes.

    Each block sends one record per distinct hash. Hashes are compared by shard and 32 further bits
    only, so collisions can inflate a count, but the count is consistent across blocks.
    """

    def __init__(self, corpus: BlockedCorpus):
        self._shards = corpus.count
        self._reports = corpus.channel(
            tag=pa.uint32(), count=pa.uint32(), shared=pa.bool_()
        )
        self._totals = corpus.channel(tag=pa.uint32(), count=pa.int64())

    def take(
        self,
        corpus: BlockedCorpus,
        hash_block: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    ) -> GroupedData:
        """Build the messages for `counts`. `hash_block` returns a block's hashes and row indices."""
        partial_counts = corpus.scan(
            lambda block: self._report(block.number, *hash_block(block)), MESSAGE_SCHEMA
        )
        shards = self._reports.deliver(partial_counts)
        totals = shards.applyInArrow(
            lambda key, messages: self._total(key[0].as_py(), messages), MESSAGE_SCHEMA
        )
        return self._totals.deliver(totals)

    def counts(self, messages: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each hash, or 0 if it occurs in only one row."""
        totals = self._totals.unpack(messages)
        keys = (
            totals["sender"].to_numpy().astype(np.uint64) << 32
            | totals["tag"].to_numpy()
        )
        order = np.argsort(keys)
        indices = find_sorted(keys[order], self._shortened(hashes))
        return np.append(totals["count"].to_numpy()[order], 0)[indices]

    def _shortened(self, hashes: np.ndarray) -> np.ndarray:
        quotient, shard = np.divmod(hashes, np.uint64(self._shards))
        return shard << 32 | quotient.astype(np.uint32)

    def _report(
        self, block: int, hashes: np.ndarray, row_indices: np.ndarray
    ) -> pa.Table:
        keys = self._shortened(hashes)
        order = np.argsort(keys)
        starts = np.flatnonzero(changes(keys[order]))
        keys = keys[order[starts]]
        row_indices = row_indices[order]
        return self._reports.pack(
            block,
            keys >> 32,
            tag=keys.astype(np.uint32),
            count=np.diff(starts, append=len(order)),
            shared=np.minimum.reduceat(row_indices, starts)
            != np.maximum.reduceat(row_indices, starts),
        )

    def _total(self, shard: int, messages: pa.Table) -> pa.Table:
        partial_counts = self._reports.unpack(messages)
        tags = partial_counts["tag"].to_numpy()
        _, group_ids, sender_counts = np.unique(
            tags, return_inverse=True, return_counts=True
        )
        totals = np.bincount(group_ids, partial_counts["count"].to_numpy()).astype(
            np.int64
        )
        is_shared = (sender_counts[group_ids] > 1) | partial_counts["shared"].to_numpy()
        receivers = partial_counts["sender"].to_numpy()[is_shared]
        return self._totals.pack(
            shard, receivers, tag=tags[is_shared], count=totals[group_ids[is_shared]]
        )
