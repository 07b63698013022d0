"""Access to the landing, staging and warehouse layers under a single root directory."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from recallyard.schemas import FEEDS, TABLES
from recallyard.sources.filesystem import FileSystem
from recallyard.sources.landing import LandingZone
from recallyard.sources.specs import FeedSpec, TableSpec
from recallyard.sources.tables import Table
from recallyard.sources.turns import take_turn


class Warehouse:
    """Resolves feeds and tables under `root`. Holds no data, so any process can open the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)
        self._external: dict[str, DataFrame] = {}

    def bind(self, spec: TableSpec, df: DataFrame) -> None:
        """Register a read-only external table, e.g. from a catalog, without copying it."""
        self._external[spec.name] = df

    def landing(self, feed: FeedSpec) -> LandingZone:
        return LandingZone(self.spark, f"{self.root}/landing/{feed.name}", feed)

    def table(self, spec: TableSpec) -> Table:
        """Open a table, treating it as empty if it does not exist yet."""
        if spec.name in self._external:
            raise PermissionError(f"{spec.name} is kept elsewhere and can only be read")
        return Table(self.spark, self._files, self.root, spec)

    @contextmanager
    def turn(self, spec: TableSpec | None = None) -> Iterator[None]:
        """Hold the exclusive warehouse write lock, blocking until it is available.

        If `spec` sets `own_turn`, lock only that table instead. On acquiring the lock, commit any
        output that an interrupted writer had fully written but not yet moved into its table.
        """
        table_lock = spec is not None and spec.own_turn
        lock_path = f"{self.root}/turns/{spec.name if table_lock else 'tables'}"
        with take_turn(self._files, lock_path) as acquired:
            work_dirs = self._files.children(f"{self.root}/work") if acquired else []
            for locked_spec in (
                [spec] if table_lock else [t for t in TABLES if not t.own_turn]
            ):
                if locked_spec.name in work_dirs:
                    Table(
                        self.spark, self._files, self.root, locked_spec
                    ).folder.finish()
            yield

    def has(self, spec: TableSpec) -> bool:
        """Return whether a table is registered as external or contains rows."""
        return spec.name in self._external or not self.table(spec).is_empty

    def retired_folders(self) -> list[str]:
        """List the directories containing replaced or expired files from earlier runs."""
        retired_dir = f"{self.root}/retired"
        return [f"{retired_dir}/{name}" for name in self._files.children(retired_dir)]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current contents of a managed or external table."""
        if spec.name in self._external:
            return self._external[spec.name]
        return self.table(spec).read()

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as the tables it writes."""
        return f"{self.root}/progress/{stream_name}"

    def create(self) -> None:
        """Create any missing landing directories. Tables are created on first write."""
        for feed in FEEDS:
            self.landing(feed).create()

    def register_views(self, tables: Iterable[TableSpec]) -> None:
        """Register each table's current contents as a temp view with the same name."""
        for spec in tables:
            self.read(spec).createOrReplaceTempView(spec.name)
