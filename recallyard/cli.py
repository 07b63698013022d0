"""The command line: `python -m recallyard --help`."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from recallyard.jobs import (
    cycles,
    dealers,
    enrolments,
    quarantine,
    recovery,
    reporting,
    vehicles,
)
from recallyard.jobs.common import in_turn
from recallyard.jobs.rekeying import rekey_facts
from recallyard.jobs.runs import Counts, Run, run_logged, utc_now
from recallyard.models.recovery import is_recovered
from recallyard.models.repairs import latest_state, get_valid_changes
from recallyard.plans.catalog import all_plans
from recallyard.schemas import (
    DEALER_STAGING,
    ORDER_PLACES,
    REPAIR_FACT,
    REPAIR_FEED,
    TABLES,
    VEHICLE_CHANGES,
    VEHICLE_MASTER,
)
from recallyard.session import build_session
from recallyard.sources.specs import TableSpec
from recallyard.sources.warehouse import Warehouse
from recallyard.streaming import loads, monitors
from recallyard.streaming.runner import Pace


def _with_table_input(
    spec: TableSpec, job: Callable[..., Counts]
) -> Callable[[Warehouse, Run], Counts]:
    return in_turn(lambda warehouse, run: job(warehouse, run, warehouse.read(spec)))


def _with_feed_state_input(
    job: Callable[..., DataFrame],
) -> Callable[[Warehouse, Run], DataFrame]:
    def with_feed_state(warehouse: Warehouse, run: Run) -> DataFrame:
        changes = get_valid_changes(warehouse.landing(REPAIR_FEED).read())
        return job(warehouse, run, latest_state(changes))

    return with_feed_state


def _rekey(warehouse: Warehouse, run: Run, versions: DataFrame) -> Counts:
    affected = rekey_facts(warehouse, run, versions)
    return Counts(affected.count(), affected.filter("survives").count())


def _with_recovery_counts(
    job: Callable[..., DataFrame],
) -> Callable[[Warehouse, Run], Counts]:
    def counted(warehouse: Warehouse, run: Run) -> Counts:
        outcomes = job(warehouse, run)
        return Counts(outcomes.count(), outcomes.filter(is_recovered()).count())

    return counted


# Runs that keep their own marks and log entries.
CYCLES = {
    "full": cycles.full_run,
    "ownership": cycles.ownership_cycle,
    "dealers": cycles.dealer_cycle,
    "enrolments": cycles.enrolment_cycle,
    "repairs": cycles.repair_cycle,
}
JOBS = {
    "merge-build-records": _with_table_input(
        VEHICLE_CHANGES, vehicles.merge_build_records
    ),
    "reload-vehicles": _with_table_input(VEHICLE_CHANGES, vehicles.reload_vehicles),
    "refresh-golden": vehicles.refresh_golden,
    "refresh-profile": vehicles.refresh_profile,
    "publish-dealers": _with_table_input(DEALER_STAGING, dealers.publish_staged),
    "rebuild-closure": dealers.rebuild_closure,
    "rekey-facts": _with_table_input(VEHICLE_MASTER, _rekey),
    "enrol-eligible": enrolments.enrol_eligible,
    "sync-completions": enrolments.sync_completions,
    "refresh-snapshot": reporting.refresh_snapshot,
    "rebuild-calendar": reporting.rebuild_calendar,
    "reprocess-exports": _with_recovery_counts(recovery.reprocess_exports),
    "reload-assignments": _with_recovery_counts(
        _with_feed_state_input(recovery.reload_assignments)
    ),
    "replay-rejects": _with_recovery_counts(
        _with_feed_state_input(recovery.replay_feed_rejects)
    ),
}
STREAMS = {
    "dealer-files": loads.stage_dealer_files,
    "enrolment-exports": loads.merge_enrolment_exports,
    "repair-changes": loads.apply_repair_changes,
    "change-history": monitors.keep_change_history,
    "repair-activity": monitors.count_activity,
    "stalled-orders": monitors.watch_stalled_orders,
    "recall-matches": monitors.match_enrolments_to_repairs,
}
TABLE_SPECS = {spec.name: spec for spec in TABLES}


def _open(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.root)
    warehouse.create()
    return warehouse


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a table with the rows of a Parquet file or folder."""
    warehouse = _open(spark, args)
    spec = TABLE_SPECS[args.table]
    with warehouse.turn(spec):
        written = warehouse.table(spec).replace(
            spark.read.parquet(args.path), utc_now()
        )
        if spec is REPAIR_FACT:
            warehouse.table(ORDER_PLACES).replace(warehouse.read(spec))
    print(f"{args.table}: {written.count} rows")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a load or a refresh, and record it in the batch log."""
    warehouse = _open(spark, args)
    if args.job in CYCLES:
        result = CYCLES[args.job](warehouse, args.now)
    else:
        result = run_logged(warehouse, args.job, args.now, JOBS[args.job])
    for name, counts in (
        result if isinstance(result, dict) else {args.job: result}
    ).items():
        print(
            f"{name}: {counts.extracted} read, {counts.loaded} loaded, {counts.rejected} rejected"
        )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a stream; without --every it catches up and stops."""
    pace = Pace(args.every, args.files_per_batch)
    STREAMS[args.name](_open(spark, args), pace).awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the tables and the recall_lineage view with Spark SQL."""
    reporting.register_sql_objects(Warehouse(spark, args.root))
    _write_or_show(spark.sql(args.statement), args)


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire old log days, and list the folders of retired files, which can be deleted."""
    warehouse = Warehouse(spark, args.root)
    for spec in TABLES:
        if spec.retention_days:
            quarantine.expire_log_partitions(warehouse, Run(args.now), spec)
    for path in warehouse.retired_folders():
        print(path)


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, or rehearse a load, over a folder of Parquet extracts."""
    _write_or_show(all_plans()[args.name](spark, args.data_dir), args)


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="recallyard", description="Run the recall warehouse."
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit provides one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, needs_root: bool = True, **details
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        text = action.__doc__
        sub = commands.add_parser(name, help=text, description=text, **details)
        sub.set_defaults(action=action)
        if needs_root:
            sub.add_argument("root", help="the warehouse's folder")
        return sub

    load = command(_import)
    load.add_argument(
        "table", choices=TABLE_SPECS, metavar="table", help=", ".join(TABLE_SPECS)
    )
    load.add_argument("path")

    run = command(_run)
    run.add_argument(
        "job", choices=CYCLES | JOBS, metavar="job", help=", ".join(CYCLES | JOBS)
    )

    stream = command(_stream)
    stream.add_argument(
        "name", choices=STREAMS, metavar="name", help=", ".join(STREAMS)
    )
    stream.add_argument(
        "--every", help='how often to look for files, such as "15 minutes"'
    )
    stream.add_argument("--files-per-batch", type=int)

    query = command(_sql)
    query.add_argument("statement")

    plans = all_plans()
    listing = [
        f"{name}\n    {plan.__doc__.splitlines()[0]}" for name, plan in plans.items()
    ]
    plan = command(
        _plan,
        needs_root=False,
        epilog="\n".join(listing),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    plan.add_argument(
        "name", choices=plans, metavar="name", help="one of the plans below"
    )
    plan.add_argument("data_dir")

    for timed in (run, command(_maintain)):
        timed.add_argument(
            "--now", type=_utc_time, default=utc_now(), help="the run time, in UTC"
        )
    for reading in (query, plan):
        reading.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.action(spark or build_session(master=args.master), args)
