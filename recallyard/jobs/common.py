"""Table maintenance helpers shared across jobs."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame

from recallyard.jobs.runs import Run
from recallyard.operators.checks import require_unique
from recallyard.operators.joins import union_by_name
from recallyard.operators.latest import latest_per_key
from recallyard.sources.tables import Table, WriteResult
from recallyard.sources.warehouse import Warehouse


def in_turn(job: Callable) -> Callable:
    """Decorate a job so that it holds the warehouse write lock while it runs."""

    @wraps(job)
    def wrapper(warehouse: Warehouse, *args, **kwargs):
        with warehouse.turn():
            return job(warehouse, *args, **kwargs)

    return wrapper


def union_with_existing_rows(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union `df` with existing rows that share its keys, reading only the relevant partitions."""
    existing = table.read_alongside(df).join(
        df.select(*keys).distinct(), list(keys), "left_semi"
    )
    return df.unionByName(existing)


def upsert_latest(table: Table, df: DataFrame, order_by: Sequence[str]) -> WriteResult:
    """Upsert the latest row for each incoming key, comparing both incoming and existing rows.

    The result is independent of arrival order. The current row for every incoming key is written,
    even on a replay. The table must be partitioned by a subset of its key.
    """
    keys = table.spec.key
    latest = latest_per_key(union_with_existing_rows(table, df, keys), keys, order_by)
    return table.upsert(latest, elsewhere=())


def register(
    registry: Table,
    run: Run,
    incoming: DataFrame,
    assign_keys: Callable[[DataFrame, DataFrame, int], DataFrame],
    rebuild: bool,
) -> WriteResult:
    """Append `assign_keys(incoming, existing, last_key)` to a key registry, or rebuild it.

    Fails before writing if an id or surrogate key would be null or duplicated.
    """
    spec = registry.spec
    existing = (
        spec.empty(registry.spark) if rebuild else registry.read_alongside(incoming)
    )
    last_key = 0 if rebuild else registry.last_key
    new_rows = assign_keys(incoming, existing, last_key)
    duplicate_ids = existing.join(new_rows, spec.hashed_by, "left_semi").select(
        spec.hashed_by
    )
    reused_keys = new_rows.filter(new_rows[spec.surrogate] <= last_key).select(
        spec.surrogate
    )
    key_values = union_by_name(
        df.selectExpr(f"'{column}' AS column_name", f"string({column}) AS value")
        for column, conflicts in (
            (spec.hashed_by, duplicate_ids),
            (spec.surrogate, reused_keys),
        )
        for df in (new_rows, conflicts)
    )
    require_unique(key_values, key_values.columns, spec.name)
    return (
        registry.replace(new_rows, run.now)
        if rebuild
        else registry.append(new_rows, run.now)
    )
