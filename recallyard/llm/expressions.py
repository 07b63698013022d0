"""Column expressions for operators that use only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
    zip_with,
)

_CHUNK_SIZE = 256


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using `lower` as a fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return transform(F.array(value), lambda x: func(x))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with `combine`, starting from 0.

    Appending to an array copies it, so long arrays are processed in chunks.
    """

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        def append_total(acc: Column, x: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), x))

        totals = aggregate(chunk, F.array(initial).cast("array<int>"), append_total)
        return F.slice(totals, 1, size(chunk))

    def split_into_chunks(array: Column) -> Column:
        starts = sequence(lit(1), size(array) + 1, lit(_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _CHUNK_SIZE))

    def reduce_chunk(chunk: Column) -> Column:
        return aggregate(chunk, lit(0), lambda acc, x: combine(acc, x))

    def scan_and_flatten(chunks: Column) -> Column:
        initial_values = scan_chunk(transform(chunks, reduce_chunk), lit(0))
        return flatten(zip_with(chunks, initial_values, scan_chunk))

    return bind_once(bind_once(values, split_into_chunks), scan_and_flatten)
