"""Tests for tables: defaults, upserts, layout, interrupted writes, concurrency and retention."""

import os
import re
from concurrent.futures import wait
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from recallyard import schemas
from recallyard.operators.checks import DataQualityError
from recallyard.session import in_background, run_concurrently
from recallyard.sources import turns
from recallyard.sources.filesystem import FileSystem
from recallyard.sources.scratch import materialize, scratch_scope, shared_folder
from recallyard.sources.specs import RUN_TIME_DEFAULT, Field, TableSpec
from recallyard.sources.warehouse import Warehouse
from tests.stock import make_enrolment_row, seed_table
from tests.support import NOW, day, make_df, physical_plan, values

VISITS = TableSpec(
    "visits",
    (
        Field("id", "bigint", required=True),
        Field("day", "date"),
        Field("note", default="none"),
        Field("loaded_at", "timestamp", default=RUN_TIME_DEFAULT),
    ),
    key=("id",),
    dated_by="day",
)
JANUARY = day("2024-01-15")
FEBRUARY = day("2024-02-15")
MARCH = day("2024-03-15")
STORED_ROWS = [(1, JANUARY, "a"), (2, JANUARY, "b"), (3, FEBRUARY, "c"), (4, None, "d")]


@pytest.fixture
def visits(spark):
    return lambda *rows: make_df(spark, "id bigint, day date, note string", rows)


@pytest.fixture
def table(warehouse, visits):
    table = warehouse.table(VISITS)
    table.replace(visits(*STORED_ROWS), NOW)
    return table


def reopen_table(warehouse):
    """Read the table's rows through a new Warehouse instance, as another process would."""
    return values(
        Warehouse(warehouse.spark, warehouse.root).read(VISITS), "id", "day", "note"
    )


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_missing_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.read(VISITS)
    assert df.count() == 0
    assert df.dtypes == [(field.name, field.type) for field in VISITS.fields]


def test_append_applies_defaults_to_omitted_columns_and_preserves_nulls(
    spark, warehouse, visits
):
    table = warehouse.table(VISITS)
    table.append(make_df(spark, "id int", [(1,)]), NOW)
    table.append(visits((2, None, None)), NOW)
    assert values(table.read()) == [(1, None, "none", NOW), (2, None, None, NOW)]
    with pytest.raises(ValueError, match="needs values for id"):
        table.append(make_df(spark, "note string", [("x",)]))


def test_upsert_moves_rows_between_partitions_without_duplicates(
    warehouse, table, visits
):
    table.upsert(
        visits(
            (3, MARCH, "moved"), (4, MARCH, "dated"), (1, None, None), (5, MARCH, "new")
        )
    )
    expected = [
        (1, None, None),
        STORED_ROWS[1],
        (3, MARCH, "moved"),
        (4, MARCH, "dated"),
        (5, MARCH, "new"),
    ]
    assert reopen_table(warehouse) == expected


def test_table_is_stored_as_plain_partitioned_parquet(spark, table, visits):
    table.upsert(visits((3, MARCH, "moved")))
    assert values(spark.read.parquet(table.path), "id", "day_month") == [
        (1, day("2024-01-01")),
        (2, day("2024-01-01")),
        (3, day("2024-03-01")),
        (4, None),
    ]
    assert re.search(
        r"PartitionFilters: \[[^\]]*day_month", physical_plan(table.read(MARCH))
    )


def test_upsert_rewrites_only_affected_partitions(table, visits):
    unaffected_files = {
        path for path in table.read().inputFiles() if "2024-01" not in path
    }
    table.upsert(visits((1, JANUARY, "changed"), (9, MARCH, "new")))
    table.upsert(visits())
    assert len(unaffected_files) == 2 and unaffected_files <= set(
        table.read().inputFiles()
    )


def test_partitions_that_cannot_match_are_pruned(table, visits):
    # Add a corrupt file so that any job scanning this partition fails.
    to_local_path(f"{table.path}/day_month=2024-02-01/damaged.parquet").write_text(
        "not Parquet"
    )
    table.upsert(visits((1, JANUARY, "changed")), elsewhere=())
    january_df = table.read_alongside(visits(STORED_ROWS[0]))
    assert values(january_df, "id", "note") == [(1, "changed"), (2, "b")]


def test_deleted_keys_are_not_reused(warehouse, table, visits):
    table.upsert(
        visits((1, JANUARY, "kept")), delete=visits(*STORED_ROWS[::3], STORED_ROWS[3])
    )
    assert reopen_table(warehouse) == [(1, JANUARY, "kept"), *STORED_ROWS[1:3]]
    assert warehouse.table(VISITS).last_key == 4


@pytest.mark.parametrize(
    "since, copies", [("2024-01-15", 1), ("2024-01-16", 2), ("2024-03-01", 2)]
)
def test_upsert_does_not_match_rows_outside_lookback_window(
    table, visits, since, copies
):
    table.upsert(visits((1, MARCH, "again")), since=day(since))
    assert values(table.read(), "id") == [(1,)] * copies + [(2,), (3,), (4,)]


def test_rejected_or_failed_write_leaves_table_unchanged(warehouse, table, visits):
    with pytest.raises(DataQualityError, match="1 repeated"):
        table.upsert(visits((1, MARCH, "x"), (1, MARCH, "y")))
    with pytest.raises(DataQualityError, match="required column id"):
        table.append(visits((None, MARCH, "x")))
    with pytest.raises(PySparkException, match="boom"):
        table.replace(
            table.read().selectExpr("if(id = 3, raise_error('boom'), id) AS id")
        )
    assert reopen_table(warehouse) == STORED_ROWS


def test_table_can_be_overwritten_with_subset_of_itself(warehouse, table):
    table.replace(table.read().filter("id = 1"))
    assert reopen_table(warehouse) == STORED_ROWS[:1]


@pytest.mark.parametrize("moves_done", [1, 2])
def test_next_writer_completes_interrupted_swap(warehouse, monkeypatch, moves_done):
    def make_enrolments(*dates):
        return [
            make_enrolment_row(key, key, enrolment_date=date)
            for key, date in enumerate(dates)
        ]

    seed_table(warehouse, schemas.ENROLMENT_FACT, *make_enrolments(JANUARY, FEBRUARY))
    original_move = FileSystem.move
    remaining_moves = iter(range(moves_done))

    def move_or_fail(fs, source, target):
        if "replacing" in source + target and next(remaining_moves, None) is None:
            raise OSError("stopped")
        return original_move(fs, source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(FileSystem, "move", move_or_fail)
        seed_table(warehouse, schemas.ENROLMENT_FACT, *make_enrolments(FEBRUARY, MARCH))
    with warehouse.turn():
        actual = values(warehouse.read(schemas.ENROLMENT_FACT), "enrolment_date")
    assert actual == [(FEBRUARY,), (MARCH,)]


def test_concurrent_writers_each_acquire_lock_and_get_unique_key(spark, warehouse):
    log_spec = replace(VISITS, grain="day")

    def insert_row():
        writer_warehouse = Warehouse(spark, warehouse.root)
        with writer_warehouse.turn():
            table = writer_warehouse.table(log_spec)
            table.put([{"id": table.last_key + 1, "day": MARCH}], NOW)

    run_concurrently(spark, *[insert_row] * 6)
    assert values(warehouse.read(log_spec), "id") == [(key + 1,) for key in range(6)]


def test_lock_held_by_another_application_blocks_until_lease_expires(spark, warehouse):
    lock_dir = to_local_path(f"{warehouse.root}/turns/tables/other")
    lock_dir.mkdir(parents=True)

    def acquire_lock():
        with warehouse.turn():
            return lock_dir.exists()

    with in_background(spark, acquire_lock) as (future,):
        was_blocked = not wait([future], timeout=1).done
        expired_mtime = lock_dir.stat().st_mtime - turns.LEASE_SECONDS
        os.utime(lock_dir.parent, (expired_mtime, expired_mtime))
    assert was_blocked and future.result() is False


def test_files_are_sorted_by_cluster_columns(spark, warehouse, as_if_large):
    table = warehouse.table(replace(VISITS, dated_by=None, cluster_by=("note",)))
    table.replace(spark.range(400).selectExpr("id", "md5(string(id)) AS note"))
    files = [path.replace("%20", " ") for path in table.read().inputFiles()]
    notes_per_file = [
        [row.note for row in spark.read.parquet(path).collect()] for path in files
    ]
    assert len(files) > 1 and all(notes == sorted(notes) for notes in notes_per_file)


def test_retention_archives_files_from_other_runs_instead_of_deleting(
    warehouse, visits, tmp_path
):
    log_table = warehouse.table(replace(VISITS, grain="day"))
    visits(STORED_ROWS[0]).coalesce(1).write.parquet(
        f"{log_table.path}/day_day={JANUARY}"
    )
    log_table.append(visits(STORED_ROWS[2], (5, MARCH, "kept")))
    log_table.drop_before(MARCH)

    assert values(log_table.read(), "id") == [(5,)]
    (retired_dir,) = warehouse.retired_folders()
    assert [
        path.parent.name for path in to_local_path(retired_dir).rglob("*.parquet")
    ] == ["day_day=2024-01-15"]
    assert not list(tmp_path.rglob("day_day=2024-02-15"))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (output_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in output_file


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def write_scratch_file():
        return to_local_path(
            materialize(spark.range(3, numPartitions=1)).inputFiles()[0]
        )

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and not any(path.exists() for path in scoped_files)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
