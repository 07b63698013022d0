"""Tests for plan outputs and physical plan scalability on sample and edge-case data."""

import re
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from importlib.resources import files

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from recallyard.functions.times import to_micros
from recallyard.plans import sql
from recallyard.plans.catalog import all_plans
from tests.support import (
    LARGE_SCALE_SETTINGS,
    NOW,
    connect_duckdb,
    physical_plan,
    settings,
)

PLANS = all_plans()
PLANS_WITH_SQL = [
    name for name in PLANS if files(sql).joinpath(f"{name}.sql").is_file()
]

# Matches joins without a join key, Python or pandas UDFs, and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Sort \[.*\n.*Exchange SinglePartition"
)


class PlanResultCache:
    """Caches each plan's result. Plans run concurrently because small ones leave most cores idle."""

    def __init__(self, spark, data_dir, pool):
        self.spark = spark
        self.data_dir = data_dir
        self.pool = pool
        self.started = {}

    def start(self, name):
        if name not in self.started:
            plan = PLANS[name]
            self.started[name] = self.pool.submit(
                lambda: plan(self.spark, self.data_dir).toArrow()
            )
        return self.started[name]

    def __getitem__(self, name):
        return self.start(name).result()


@contextmanager
def running(request, spark, data_dir):
    pool = ThreadPoolExecutor(max_workers=6)
    results = PlanResultCache(spark, data_dir, pool)
    for test in request.session.items:
        if test.cls is request.cls and hasattr(test, "callspec"):
            results.start(test.callspec.params["name"])
    try:
        yield results
    finally:
        pool.shutdown(cancel_futures=True)


class PlanChecks:

    @pytest.mark.parametrize(
        ("name", "after"),
        [
            ("repair_feed_quarantine", to_micros(NOW)),
            ("dealer_assignment_rejects", 0),
        ],
    )
    def test_reject_ids_are_contiguous(self, results, name, after):
        ids = sorted(results[name]["reject_id"].to_pylist())
        assert ids == [after + i + 1 for i in range(len(ids))]

    @pytest.mark.parametrize("name", ["repair_cycle_restart"])
    def test_order_keys_are_unique_across_runs(self, results, name):
        keys = results[name]["repair_order_key"].to_pylist()
        assert len(set(keys)) == len(keys) and min(keys) > 100000

    def test_dealer_reject_ids_continue_from_stored_max_in_run_order(self, results):
        rejects = results["dealer_quarantine_cycle"].select(["run_number", "reject_id"])
        new_rejects = sorted(
            tuple(row.values()) for row in rejects.drop_null().to_pylist()
        )
        max_id_query = connect_duckdb(results.data_dir).sql(
            "SELECT max(reject_id) FROM dealer_quarantine"
        )
        ((max_id,),) = max_id_query.fetchall()
        assert [reject_id for _, reject_id in new_rejects] == list(
            range(max_id + 1, max_id + 1 + len(new_rejects))
        )

    def test_logged_runs_end_after_they_start(self, results):
        assert all(
            run["start_time"] < run["end_time"]
            for run in results["batch_audit_log"].to_pylist()
        )


class TestSampleExtracts(PlanChecks):
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_root):
        with running(request, spark, str(data_root / "sf0.001")) as results:
            yield results


class TestOddRows(PlanChecks):
    @pytest.fixture(scope="class")
    @classmethod
    def physical_plans(cls):
        """Capture the physical plan of every final result and intermediate write."""
        captured_plans = []

        def with_plan_capture(action):
            def wrapper(df):
                captured_plans.append(physical_plan(df))
                return action(df)

            return wrapper

        with pytest.MonkeyPatch.context() as monkeypatch:
            monkeypatch.setattr(
                DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
            )
            monkeypatch.setattr(
                DataFrame, "toArrow", with_plan_capture(DataFrame.toArrow)
            )
            yield captured_plans

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, odd_dir, physical_plans):
        with settings(spark, LARGE_SCALE_SETTINGS), running(
            request, spark, odd_dir
        ) as results:
            yield results

    def test_physical_plans_have_no_unscalable_operators(self, results, physical_plans):
        wait([results.start(name) for name in PLANS_WITH_SQL])
        assert len(physical_plans) > len(PLANS_WITH_SQL)
        assert [
            match
            for plan in physical_plans
            for match in UNSCALABLE_PLAN_PATTERN.findall(plan)
        ] == []

    def test_unscalable_pattern_detects_unpartitioned_window(self, spark):
        df = spark.range(9, numPartitions=3)
        assert UNSCALABLE_PLAN_PATTERN.search(
            physical_plan(df.selectExpr("rank() OVER (ORDER BY -id)"))
        )

    def test_plans_with_sql_return_rows_on_edge_case_data(self, results):
        assert [name for name in PLANS_WITH_SQL if results[name].num_rows == 0] == []
