"""Byte-level BPE encoding and decoding of DataFrames. See `vocabulary` for the algorithm."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recallyard.llm.batches import annotate
from recallyard.llm.splitting import SPLIT_PATTERN, split_texts
from recallyard.llm.vocabulary import load_vocabulary
from recallyard.llm.words import binary_array, lengths_to_offsets

MAX_RANK_FILE_BYTES = 64 << 20

_PACKED_ID_DTYPE = np.dtype("<u4")

# Larger batches amortize the cost of encoding words that repeat across texts.
_BATCH_BYTES = 8 << 20


def encode_texts(
    docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, packed: bool = False
) -> DataFrame:
    """Tokenize `text` and add `token_ids` and `n_tokens`, without a shuffle.

    Each line of `rank_file` holds a Base64 token and its rank, which is also its ID. Each match of
    `pattern` is encoded independently, with no special tokens. Null or empty text has no tokens.
    IDs are returned as an array or, if `packed`, as a binary value of little-endian 32-bit
    integers, the format that training jobs read.
    """
    ranks = _read_rank_file(rank_file)

    def encode_batch(batch: pa.RecordBatch) -> tuple:
        pieces, pieces_per_text = split_texts(batch["text"], pattern)
        ids, tokens_per_piece = load_vocabulary(ranks).encode(pieces)
        offsets = lengths_to_offsets(tokens_per_piece)[
            lengths_to_offsets(pieces_per_text)
        ]
        n_tokens = np.diff(offsets)
        if packed:
            return (
                binary_array(
                    ids.astype(_PACKED_ID_DTYPE), n_tokens * _PACKED_ID_DTYPE.itemsize
                ),
                n_tokens,
            )
        return pa.ListArray.from_arrays(offsets, ids), n_tokens

    ids_type = "binary" if packed else "array<int>"
    return annotate(
        docs,
        encode_batch,
        f"token_ids {ids_type}, n_tokens bigint",
        piece_bytes=_BATCH_BYTES,
    )


def decode_tokens(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode `token_ids`, either packed or an array, into a binary `decoded` column.

    Null decodes to empty bytes. An out-of-vocabulary ID fails the job.
    """
    ranks = _read_rank_file(rank_file)
    packed = dict(encoded.dtypes)["token_ids"] == "binary"

    def decode_batch(batch: pa.RecordBatch) -> tuple:
        sequences = batch["token_ids"].to_pylist()
        if packed:
            sequences = (
                np.frombuffer(buffer or b"", _PACKED_ID_DTYPE).tolist()
                for buffer in sequences
            )
        vocabulary = load_vocabulary(ranks)
        return ([vocabulary.decode(ids or ()) for ids in sequences],)

    return annotate(encoded, decode_batch, "decoded binary", text=None)


def _read_rank_file(path: str) -> bytes:
    if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary, which every task must hold"
        )
    return Path(path).read_bytes()
