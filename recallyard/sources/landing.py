"""Landing zone CSV feeds: UTF-8, one header row, quotes escaped by doubling, multiline values.

Values round-trip unchanged, and nulls remain distinct from empty strings.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from recallyard.functions.text import date_in_name
from recallyard.session import run_concurrently
from recallyard.sources.filesystem import FileSystem
from recallyard.sources.specs import FeedSpec

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # The default would read a quoted empty field as null, so use Unicode noncharacters instead.
    "nullValue": "\uffff\ufffe\uffff",
    "recursiveFileLookup": "true",
}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so each must be small enough for one task.
MIN_FILE_RECORDS = 10_000
MAX_FILE_RECORDS = 500_000

_PLAIN_PATH = r"\A[A-Za-z0-9][\w.-]*(/[A-Za-z0-9][\w.-]*)*\z"
_ESCAPED_PREFIX = "escaped+"
_GLOB_CHARACTERS = re.compile(r"[*?\[\]{}\\]")
_PART_FILE = r"/part-[0-9]+-[0-9a-f-]{36}[.-]c[0-9]+\.csv\z"


def delivery_name(landed_file: Column) -> Column:
    """Return a landed file's original delivery name; see `LandingZone.write_named`."""
    name = regexp_replace(landed_file, _PART_FILE, "")
    unescaped = url_decode(substr(name, lit(len(_ESCAPED_PREFIX) + 1)))
    return when(name.startswith(_ESCAPED_PREFIX), unescaped).otherwise(name)


def delivery_date(name: Column) -> Column:
    """Extract the date from a delivery's file name, ignoring its parent directories."""
    return date_in_name(substring_index(name, "/", -1))


class LandingZone:
    """The directory tree where one feed's files arrive. Landed files are immutable.

    Rows include `landed_file`, the source file's path relative to the landing directory.
    Spark pushes filters on this column down to the file listing and skips non-matching files.
    """

    def __init__(self, spark: SparkSession, path: str, feed: FeedSpec):
        self.spark, self.feed = spark, feed
        self._files = FileSystem(spark, path)
        self.path = self._files.qualify(path)

    def create(self) -> None:
        self._files.make_folder(self.path)

    def read(self) -> DataFrame:
        """Read all files in the landing zone."""
        return self._read([self.path])

    def read_except(self, processed_files_df: DataFrame) -> DataFrame:
        """Read the files not listed in the `landed_file` column of `processed_files_df`."""
        listing_reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files_df = listing_reader.load(self.path).select("path", self._landed_file())
        pending_df = files_df.join(
            processed_files_df, "landed_file", "left_anti"
        ).select("path")
        return self._read(
            [_GLOB_CHARACTERS.sub(r"\\\g<0>", path) for (path,) in pending_df.collect()]
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that reads each file once, in arrival order."""
        reader = self.spark.readStream.schema(self.feed.ddl).options(**READ_OPTIONS)
        # By default a file moved in with a modification time over a week old would be ignored.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.csv(self.path).select("*", self._landed_file())

    def write(self, df: DataFrame, name: str) -> None:
        """Write rows to a new directory of gzipped CSV files and publish it atomically."""
        staging_path = self._draft()
        self._writer(df.select(*self.feed.columns), df.count()).csv(
            staging_path, compression="gzip"
        )
        self._reveal(staging_path, name)

    def write_in_turns(
        self, df: DataFrame, batch_col: Column, turns: int
    ) -> Iterator[int]:
        """Stage `turns` batches in one pass, then publish each in order and yield its 0-based index."""
        staging_path = self._draft()
        batched_df = df.select(*self.feed.columns, batch_col.alias("turn"))
        self._writer(batched_df, df.count() // turns).partitionBy("turn").csv(
            staging_path
        )
        for batch_index in range(turns):
            if self._files.exists(f"{staging_path}/turn={batch_index}"):
                self._reveal(
                    f"{staging_path}/turn={batch_index}", f"turn-{batch_index}"
                )
            yield batch_index

    def write_named(self, df: DataFrame, name: Column) -> None:
        """Write each row to the file given by `name`, relative to the landing directory.

        A delivery too large for one task becomes a directory of part files with the same name.
        Names that are not plain relative paths are escaped to prevent path traversal and to stop
        Spark treating them as hidden. `delivery_name` recovers the original name in both cases.
        """
        escaped = concat(
            lit(_ESCAPED_PREFIX), replace(url_encode(name), lit("*"), lit("%2A"))
        )
        target = when(name.rlike(_PLAIN_PATH), name).otherwise(escaped)
        output_df = df.select(*self.feed.columns, target.alias("target")).hint(
            "rebalance", "target"
        )
        staging_path = self._draft()
        writer = output_df.write.partitionBy("target")
        writer.options(**WRITE_OPTIONS, maxRecordsPerFile=MAX_FILE_RECORDS).csv(
            staging_path
        )

        def publish(partition: str) -> None:
            parts = self._files.children(f"{staging_path}/{partition}")
            source = (
                f"{staging_path}/{partition}/{parts[0]}"
                if len(parts) == 1
                else f"{staging_path}/{partition}"
            )
            self._reveal(source, unquote(partition.partition("=")[2]))

        run_concurrently(
            self.spark,
            *[
                partial(publish, partition)
                for partition in self._files.children(staging_path)
            ],
        )
        self._files.remove(staging_path)

    def _read(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.schema(self.feed.ddl).options(**READ_OPTIONS).csv(paths)
        return df.select("*", self._landed_file())

    def _landed_file(self) -> Column:
        relative_path = substring_index(
            "_metadata.file_path", f"{self._files.as_in_uri(self.path)}/", -1
        )
        decoded = url_decode(replace(relative_path, lit("+"), lit("%2B")))
        return (
            when(relative_path.contains("%"), decoded)
            .otherwise(relative_path)
            .alias("landed_file")
        )

    def _writer(self, df: DataFrame, record_count: int) -> DataFrameWriter:
        """Return a writer that targets one file per core, within the per-file record limits."""
        records_per_core = math.ceil(
            record_count / self.spark.sparkContext.defaultParallelism
        )
        records_per_file = min(
            max(records_per_core, MIN_FILE_RECORDS), MAX_FILE_RECORDS
        )
        return df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=records_per_file)

    def _draft(self) -> str:
        return f"{self.path}/_draft-{uuid4().hex}"

    def _reveal(self, source: str, name: str) -> None:
        target = f"{self.path}/{name}"
        self._files.make_folder(target.rpartition("/")[0])
        if not self._files.move(source, target):
            raise FileExistsError(f"{target} has been delivered already")
