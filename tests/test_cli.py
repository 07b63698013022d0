"""End-to-end tests for the command-line interface."""

import pytest

from recallyard import cli, schemas
from recallyard.sources.warehouse import Warehouse
from tests.stock import change, write_landing_file
from tests.support import values

pytestmark = pytest.mark.usefixtures("few_rows")


def test_all_jobs_run_on_empty_warehouse_and_old_log_partitions_expire(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for job in cli.JOBS:
        cli.main(["run", warehouse.root, job, "--now", "2020-01-01"], spark)
    log_rows = values(warehouse.read(schemas.BATCH_LOG), "batch_name", "status")
    assert log_rows == [(job, "SUCCESS") for job in sorted(cli.JOBS)]

    cli.main(["maintain", warehouse.root], spark)
    assert warehouse.read(schemas.BATCH_LOG).count() == 0
    assert not list(tmp_path.rglob("run_date_day=2020-01-01"))


def test_stream_processes_available_data_and_stops(spark, warehouse):
    write_landing_file(
        warehouse, schemas.REPAIR_FEED, "1.csv", change("R1", "2024-03-05")
    )
    cli.main(["stream", warehouse.root, "change-history"], spark)
    assert values(warehouse.read(schemas.CHANGE_HISTORY), "repair_order_id") == [
        ("R1",)
    ]


def test_plan_command_lists_and_shows_plans(spark, odd_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["plan", "--help"], spark)
    assert "dealer_roots\n    The true top-level group" in capsys.readouterr().out
    cli.main(["plan", "unique_key_check", odd_dir], spark)
    assert "repair_order_id" in capsys.readouterr().out
