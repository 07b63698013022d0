"""Tables stored as plain partitioned Parquet, readable by `spark.read.parquet` or any other tool.

Overwriting a path that the same job is reading would destroy its data, so affected partitions are
rewritten to a temporary directory and then swapped in. Each table has a single writer at a time;
see `Warehouse.turn`.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from recallyard.operators import merge
from recallyard.operators.checks import DataQualityError, require_unique
from recallyard.session import run_concurrently
from recallyard.sources.filesystem import FileSystem
from recallyard.sources.folders import TableFolder
from recallyard.sources.scratch import (
    PARQUET_OPTIONS,
    materialize_measuring,
    collect_metrics,
)
from recallyard.sources.specs import TableSpec

_LOG_IDS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class WriteResult:
    """The incoming rows of a write and their count."""

    count: int
    rows: DataFrame


@dataclass(frozen=True)
class StagedUpsert(WriteResult):
    """Materialized source rows for an upsert, with their target partitions.

    `key_span` is the difference between their maximum and minimum surrogate keys.
    """

    partitions: frozenset[str]
    key_span: int


class Table:
    """A table under the warehouse root. DataFrames read from it are valid until the next write.

    Write methods fill missing columns with their defaults, using `now` as the run timestamp.
    """

    def __init__(
        self, spark: SparkSession, files: FileSystem, root: str, spec: TableSpec
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.layer}/{spec.name}"
        work, retired = (
            f"{root}/{subdir}/{spec.name}" for subdir in ("work", "retired")
        )
        self.folder = TableFolder(
            files, self.path, work, retired, bool(spec.partition_column)
        )
        self._files = files

    @property
    def is_empty(self) -> bool:
        return not self.folder.partitions()

    @property
    def last_key(self) -> int:
        """The surrogate key high-water mark, which prevents deleted keys from being reused."""
        if markers := self._files.children(f"{self.folder.work}/last_key"):
            return int(markers[0])
        return (
            0
            if self.is_empty
            else self.read().agg(F.max(self.spec.surrogate)).first()[0] or 0
        )

    def read(self, since: date | None = None, until: date | None = None) -> DataFrame:
        """Read the table, optionally filtered to dates from `since` to `until` inclusive."""
        if self.is_empty:
            return self.spec.empty(self.spark)
        df = self.spark.read.schema(self.spec.stored_ddl).parquet(self.path)
        if since or until:
            df = df.filter(self.spec.is_dated(since, until, stored=True))
        return df.select(*self.spec.columns)

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` belong to."""
        return self._read_partitions([] if self.is_empty else self.partitions_of(df))

    def partitions_of(self, df: DataFrame) -> set[str]:
        names_df = df.select(self.spec.partition_name().alias("name"))
        return set(collect_metrics(names_df, distinct=collect_set("name"))["distinct"])

    def stage(self, df: DataFrame, now: datetime | None = None) -> StagedUpsert:
        """Conform and materialize rows for `upsert`, so a job can use them before the write."""
        key = expr(self.spec.surrogate or "0L")
        df, metrics = materialize_measuring(
            self.spec.conform(df, now),
            count=F.count("*"),
            partitions=collect_set(self.spec.partition_name()),
            least=F.min(key),
            greatest=F.max(key),
        )
        key_span = (metrics["greatest"] or 0) - (metrics["least"] or 0)
        return StagedUpsert(
            metrics["count"], df, frozenset(metrics["partitions"]), key_span
        )

    def replace(
        self, df: DataFrame, now: datetime | None = None, spread: bool = True
    ) -> WriteResult:
        """Overwrite the whole table. For sorted input, `spread=False` skips the shuffle."""
        df = self.spec.conform(df, now)
        output_df = self._spread(df) if spread else df
        return WriteResult(self._overwrite(output_df, self.folder.partitions()), df)

    def append(
        self, df: DataFrame, now: datetime | None = None, spread: bool = True
    ) -> WriteResult:
        """Append without rewriting files. For sorted input, `spread=False` skips the shuffle."""
        df = self.spec.conform(df, now)
        with self.folder.draft() as temp_dir:
            if count := self._write(self._spread(df) if spread else df, temp_dir):
                self.folder.add(temp_dir)
        return WriteResult(count, df)

    def upsert(
        self,
        source: DataFrame | StagedUpsert,
        now: datetime | None = None,
        *,
        on: Sequence[str] | None = None,
        delete: DataFrame | None = None,
        since: date | None = None,
        elsewhere: Collection[str] | None = None,
    ) -> WriteResult:
        """Apply `merge.upsert`, rewriting only the affected partitions.

        Rows are matched on the table's key, which must be unique in `source`, or on the `on`
        columns. Keys in `delete` are removed in the same operation. Existing rows dated before
        `since` are excluded from matching. `elsewhere` lists the partitions to search for matches
        in addition to those of `source`; by default, the key columns of all partitions are scanned.
        """
        spec, keys = self.spec, list(on or self.spec.key)
        staged = source if isinstance(source, StagedUpsert) else self.stage(source, now)
        source, affected, can_match = (
            staged.rows,
            set(staged.partitions),
            spec.is_dated(since),
        )
        candidates = (
            set(self.folder.partitions() if elsewhere is None else elsewhere) - affected
        )
        if candidates and (affected or delete is not None):
            changed_keys_df = merge.union_keys(source, keys, delete)
            target_df = self._read_partitions(candidates).filter(can_match)
            affected |= self.partitions_of(
                target_df.join(changed_keys_df, keys, "left_semi")
            )
        if affected:
            has_key_stats = keys == [spec.surrogate] and delete is None
            bitmap_words = (
                min(staged.count, staged.key_span // 64 + 2) if has_key_stats else None
            )
            target_df = self._read_partitions(affected)
            merged_df = merge.upsert(
                target_df, source, keys, delete, can_match, bitmap_words
            )
            with self.folder.draft() as temp_dir:
                run_concurrently(
                    self.spark,
                    lambda: require_unique(source, spec.key, spec.name),
                    lambda: self._write(self._spread(merged_df), temp_dir),
                )
                self.folder.overwrite(temp_dir, affected)
        return staged

    def put(self, rows: Sequence[Mapping[str, Any]], now: datetime) -> None:
        """Upsert a few metadata rows from Python values in one task. All must share one date."""
        (key,), day = self.spec.key, rows[0].get(self.spec.dated_by)
        existing_df = self._read_partitions(
            [f"{self.spec.partition_column}={day}" if day else ""]
        )
        unchanged_df = existing_df.filter(~col(key).isin([row[key] for row in rows]))
        updates_df = self.spec.conform(self.spec.literal_rows(self.spark, rows), now)
        self._overwrite(unchanged_df.union(updates_df).coalesce(1), [])

    def drop_before(self, cutoff: date) -> None:
        """Drop partitions before `cutoff` from a day-partitioned table without reading any data."""
        for name in self.folder.partitions():
            if name < f"{self.spec.partition_column}={cutoff}":
                self.folder.drop(name)

    def _read_partitions(self, names: Collection[str]) -> DataFrame:
        paths = [
            path for name in names if self._files.exists(path := f"{self.path}/{name}")
        ]
        if not paths:
            return self.spec.empty(self.spark)
        return self.spark.read.schema(self.spec.ddl).parquet(*paths)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition by table partition, splitting large partitions across multiple tasks."""
        spec = self.spec
        if not spec.partition_column:
            return df.hint("rebalance", *spec.sort_order[:1])
        df = df.withColumn(spec.partition_column, spec.partition())
        if spec.dated_by and spec.grain == "day":
            # Even a small log has hundreds of daily partitions, too many for one coalesced task.
            num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            key_bucket = expr(f"{spec.surrogate} DIV {_LOG_IDS_PER_TASK}")
            return df.repartition(num_tasks, spec.partition_column, key_bucket)
        return df.hint("rebalance", spec.partition_column)

    def _overwrite(self, df: DataFrame, partitions: Collection[str]) -> int:
        with self.folder.draft() as temp_dir:
            count = self._write(df, temp_dir)
            if count:
                self.folder.overwrite(temp_dir, partitions)
        for name in [] if count else partitions:
            self.folder.drop(name)
        return count

    def _write(self, df: DataFrame, temp_dir: str) -> int:
        """Write sorted files, null-check and count rows in the same pass, and save the max key."""
        spec = self.spec
        partition_columns = list(filter(None, [self.spec.partition_column]))
        if partition_columns:
            df = df.withColumn(spec.partition_column, spec.partition())
        required_columns = [field.name for field in spec.fields if field.required]
        agg_exprs = [
            f"count_if({column} IS NULL) AS {column}" for column in required_columns
        ]
        agg_exprs += [
            "count(1) AS _count",
            f"max({spec.surrogate or 'bigint(NULL)'}) AS _last_key",
        ]
        observation = Observation()
        df = df.observe(observation, *map(expr, agg_exprs))
        if spec.sort_order:
            df = df.sortWithinPartitions(*partition_columns, *spec.sort_order)
        df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_columns).parquet(
            temp_dir
        )

        metrics = observation.get
        if nulls := [column for column in required_columns if metrics[column]]:
            raise DataQualityError(
                f"{spec.name}: null in required column {', '.join(nulls)}"
            )
        if metrics["_last_key"] is not None:
            self._note_key(metrics["_last_key"])
        return metrics["_count"]

    def _note_key(self, key: int) -> None:
        key_dir = f"{self.folder.work}/last_key"
        if markers := self._files.children(key_dir):
            self._files.move(
                f"{key_dir}/{markers[0]}", f"{key_dir}/{max(key, int(markers[0]))}"
            )
        else:
            max_key = key if self.is_empty else max(key, self.last_key)
            self._files.make_folder(f"{key_dir}/{max_key}")
