"""Pre-tokenization: splitting texts into pieces that byte-level BPE encodes independently."""

import numpy as np
import pyarrow as pa
import regex

from recallyard.llm.batches import changes
from recallyard.llm.words import Texts, binary_array

# The standard byte-level BPE split pattern: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# A character's class is the index of the capture group that matches it.
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITE_SPACE_CLASS = 1


def split_texts(
    texts: pa.Array, pattern: str = SPLIT_PATTERN
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the pattern's matches in all texts, and the match count per text."""
    if pattern == SPLIT_PATTERN:
        flat = Texts.of(texts)
        bounds = _find_default_pattern_bounds(flat)
        return binary_array(flat.data, np.diff(bounds)), np.diff(
            bounds.searchsorted(flat.offsets)
        )
    matches = [
        regex.findall(pattern, text or "", concurrent=False)
        for text in texts.to_pylist()
    ]
    pieces = pa.array([piece for row in matches for piece in row], pa.large_binary())
    return pieces, np.array([len(row) for row in matches], np.int64)


def _find_default_pattern_bounds(texts: Texts) -> np.ndarray:
    """Find the byte boundaries of `SPLIT_PATTERN` matches without allocating per-match objects."""
    data = np.frombuffer(texts.data, np.uint8)
    classes = _classify_bytes(texts.data)
    is_interior = np.ones(len(data) + 1, bool)
    is_interior[texts.offsets] = False
    is_boundary = np.append(changes(classes), True) | ~is_interior

    # Split off the last whitespace character before a non-whitespace run. If it is a plain space,
    # attach it to the following run.
    is_whitespace = classes == _WHITE_SPACE_CLASS
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & is_interior[1:-1]
    is_prefix_space = is_last_whitespace & (data[:-1] == ord(" "))
    is_boundary[:-2] |= is_prefix_space
    is_boundary[1:-1] &= ~is_prefix_space
    standalone_offsets = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
    while (is_continuation := data[standalone_offsets] >> 6 == 0b10).any():
        standalone_offsets -= is_continuation
    is_boundary[standalone_offsets] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES:
        starts = apostrophes
        for offset, byte in enumerate(suffix, 1):
            starts = starts[is_interior[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_boundary)


def _classify_code_points(code_points: list[int] | range) -> bytes:
    return bytes(
        _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex
        for code_point in code_points
    )


def _classify_bytes(text: bytes) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    data = np.frombuffer(text, np.uint8)
    classes = np.frombuffer(
        text.translate(_classify_code_points(range(256))), np.uint8
    ).copy()
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    encoded = pa.array(code_points).dictionary_encode()
    class_lookup = np.frombuffer(
        _classify_code_points(encoded.dictionary.to_pylist()), np.uint8
    )
    byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii] = np.repeat(
        class_lookup[encoded.indices.to_numpy()], byte_lengths
    )
    return classes
