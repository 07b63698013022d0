"""Quarantine rejected rows and expire old ones. See `jobs.recovery` for reprocessing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from recallyard.functions.payload import encode_payload
from recallyard.functions.times import to_micros
from recallyard.jobs.common import in_turn
from recallyard.jobs.runs import Run
from recallyard.operators.joins import join_dimension
from recallyard.operators.ordered import number_rows
from recallyard.operators.screening import ValidatedBatch
from recallyard.schemas import CHECKED_FILES, REJECT_LOG
from recallyard.sources.specs import FeedSpec, TableSpec
from recallyard.sources.tables import Table, WriteResult
from recallyard.sources.warehouse import Warehouse


def _append_rejects(log: Table, run: Run, rows: DataFrame) -> WriteResult:
    """Append rejects in a single write, adding run metadata and consecutive ids.

    Legacy systems use timestamp-based ids in the reject log, so new ids in that table also start
    above the run time in microseconds.
    """
    rejects = rows.withColumns({"batch_id": lit(run.batch_id), "reject_id": lit(None)})
    id_offset = (
        max(log.last_key, to_micros(run.now))
        if log.spec is REJECT_LOG
        else log.last_key
    )
    numbered = number_rows(
        log.spec.conform(rejects, run.now), "reject_id", [], id_offset
    )
    return log.append(numbered, spread=False)


def register_attempt(
    warehouse: Warehouse, run: Run, check: str, records: DataFrame
) -> date | None:
    """Record this attempt and return the date the check first ran on any of the records' files.

    Returns None if there was no earlier attempt. Quarantined rows from these files can only exist
    on or after the returned date.
    """
    files = records.select(lit(check).alias("check_name"), "landed_file").distinct()
    with warehouse.turn(CHECKED_FILES):
        log, first_date = warehouse.table(CHECKED_FILES), None
        if not log.is_empty:
            (first_date,) = (
                log.read().join(files, files.columns).agg(F.min("checked_on")).first()
            )
        log.append(files.withColumn("checked_on", lit(run.today)), spread=False)
    return first_date


@in_turn
def quarantine_findings(
    warehouse: Warehouse,
    run: Run,
    spec: TableSpec,
    rows: DataFrame,
    attempted: date | None = None,
    **labels: str,
) -> WriteResult:
    """Quarantine rows that failed a check, adding `labels` as constant columns identifying it.

    Each run logs its own failures. A row is skipped only if the same check has already logged an
    identical row with this run's timestamp, or since the date the run was first `attempted`.
    """
    log = warehouse.table(spec)
    if attempted:
        logged = log.read(since=attempted)
    else:
        logged = log.read(run.today, run.today).filter(col("rejected_at") == run.now)
    rows = rows.withColumns({name: lit(label) for name, label in labels.items()})
    return _append_rejects(
        log, run, rows.join(logged, [*labels, "raw_row_data"], "left_anti")
    )


@in_turn
def quarantine_refused(
    warehouse: Warehouse,
    run: Run,
    delivery: ValidatedBatch,
    feed: FeedSpec,
    source_system: str,
    source_table: str | None = None,
) -> None:
    """Quarantine a batch's rejected records in full, once per file even if the file is reread."""
    if not delivery.refusals:
        return
    log = warehouse.table(REJECT_LOG)
    source_table = source_table or feed.name
    new_rejects = delivery.refused
    if attempted := register_attempt(warehouse, run, source_table, new_rejects):
        logged = log.read(since=attempted).filter(col("source_table") == source_table)
        logged_files = logged.select("landed_file").distinct()
        new_rejects = join_dimension(
            new_rejects, logged_files, ["landed_file"], "left_anti"
        )
    labels = {"source_system": lit(source_system), "source_table": lit(source_table)}
    with_payload = new_rejects.withColumn("raw_row_data", encode_payload(feed.columns))
    _append_rejects(log, run, with_payload.withColumns(labels))


def expire_log_partitions(warehouse: Warehouse, run: Run, spec: TableSpec) -> None:
    """Drop a log's daily partitions past its retention period, regardless of which run wrote them.

    Files in other partitions are untouched. See `TableFolder` for where expired files are moved.
    """
    with warehouse.turn(spec):
        warehouse.table(spec).drop_before(run.days_back(spec.retention_days - 1))
