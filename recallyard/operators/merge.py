"""Upserts, updates and surrogate key assignment on DataFrames. Null keys never match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, struct

from recallyard.operators.ordered import number_rows
from recallyard.sources.scratch import materialize

_MAX_BROADCAST_WORDS = 2_000_000


def union_keys(
    rows: DataFrame, keys: Sequence[str], other: DataFrame | None = None
) -> DataFrame:
    """Return the key columns of `rows`, unioned with those of `other` if given."""
    return (
        rows.select(*keys)
        if other is None
        else rows.select(*keys).union(other.select(*keys))
    )


def upsert(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    delete: DataFrame | None = None,
    can_match: Column | None = None,
    key_words: int | None = None,
) -> DataFrame:
    """Remove target rows whose key appears in `rows` or `delete`, then append `rows`.

    `can_match` limits which target rows can match, for example to a recent date range. All other
    target rows are kept, so upserting one of them creates a duplicate.

    For a single integer key, `key_words` is an optional upper bound on the size, in 64-bit words,
    of a bitmap of the keys to remove. A small bitmap is broadcast to avoid shuffling the target.
    """
    removals = union_keys(rows, keys, delete).toDF(*[f"_leaving_{key}" for key in keys])
    conditions = [col(key) == col(f"_leaving_{key}") for key in keys]
    if key_words is not None and key_words <= _MAX_BROADCAST_WORDS:
        word, bit = _bitmap_position(*removals.columns)
        removals = broadcast(
            removals.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_set"))
        )
        word, bit = _bitmap_position(*keys)
        conditions = [word == col("_word"), bit.bitwiseAND(col("_set")) != 0]
    unmatched = target.join(
        removals, conditions + ([] if can_match is None else [can_match]), "left_anti"
    )
    return unmatched.unionByName(rows)


def _bitmap_position(key: str) -> tuple[Column, Column]:
    """Return the word index and bit mask for a key in a bitmap of 64-bit words."""
    return expr(f"shiftright(bigint({key}), 6)"), expr(
        f"shiftleft(1L, int({key} & 63))"
    )


def fill_missing_keys(
    rows: DataFrame, surrogate: str, order_by: Sequence[str], last_key: int
) -> DataFrame:
    """Assign surrogate keys where they are null, sorting only those rows.

    The input is read twice, so it should be materialized or cheap to compute.
    """
    is_new = col(surrogate).isNull()
    numbered = number_rows(rows.filter(is_new), surrogate, order_by, after=last_key)
    return rows.filter(~is_new).unionByName(numbered)


def with_surrogate_keys(
    rows: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    surrogate: str,
    last_key: int,
) -> DataFrame:
    """Look up the target's columns by natural key, and assign new surrogate keys to unmatched rows.

    New keys are consecutive from `last_key + 1`, in natural key order.
    """
    joined = rows.join(target, list(keys), "left")
    if not last_key:
        # Every row is new on the initial load, so there is no need to split new from existing.
        return number_rows(joined, surrogate, keys)
    return fill_missing_keys(materialize(joined), surrogate, keys, last_key)


def update_matched(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Overwrite matching target rows with the column values in `updates`, including nulls.

    Unmatched updates are dropped, never inserted. If `keep_unmatched` is False, only the updated
    rows are returned.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    packed_updates = updates.select(*keys, struct(*update_cols).alias("_update"))
    joined = target.join(
        packed_updates, list(keys), "left" if keep_unmatched else "inner"
    )
    assignments = {
        name: expr(f"nvl2(_update, _update.{name}, {name})") for name in update_cols
    }
    return joined.withColumns(assignments).select(*target.columns)


def build_new_registry_rows(
    source: DataFrame,
    registry: DataFrame,
    natural: str,
    seen: str,
    surrogate: str,
    after: int,
) -> DataFrame:
    """Build registry rows for new natural keys, numbered by earliest `seen` date, then by key."""
    first_seen = (
        source.filter(col(natural).isNotNull())
        .groupBy(natural)
        .agg(F.min(seen).alias(seen))
    )
    unregistered = first_seen.join(registry.select(natural), natural, "left_anti")
    return number_rows(unregistered, surrogate, [seen, natural], after)
