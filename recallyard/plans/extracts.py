"""Parquet extracts, commonly derived DataFrames, and a sandbox warehouse for running plans."""

from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, when

from recallyard.jobs import repairs as repair_jobs
from recallyard.jobs.runs import Run
from recallyard.models import dealers, enrolments, repairs, vehicles
from recallyard.schemas import (
    DEALER_DIMENSION,
    DEALER_FEED,
    DEALER_REJECTS,
    ENROLMENT_FACT,
    ENROLMENT_FEED,
    RECALL_CAMPAIGNS,
    REPAIR_FACT,
    REPAIR_FEED,
    REPAIR_REGISTRY,
    VEHICLE_GOLDEN,
    VEHICLE_MASTER,
    VEHICLE_OWNERSHIP,
)
from recallyard.session import run_concurrently
from recallyard.settings import DEFAULT_WATERMARKS
from recallyard.sources.scratch import materialize, scratch_path
from recallyard.sources.specs import FeedSpec, TableSpec
from recallyard.sources.warehouse import Warehouse

# The extracts end on 30 June 2025, so plans run as of the following midnight.
RUN = Run(datetime(2025, 7, 1, tzinfo=UTC), batch_id=1)

OWNERSHIP_WATERMARK = DEFAULT_WATERMARKS["ownership_extract"].date()
DEALER_FILE_WATERMARK = DEFAULT_WATERMARKS["dealer_files"].date()
DEALER_LOAD_WATERMARK = DEFAULT_WATERMARKS["dealer_feed"].date()
ENROLMENT_WATERMARK = DEFAULT_WATERMARKS["enrolment_feed"].date()
REPAIR_WATERMARK = DEFAULT_WATERMARKS["repair_feed"]

# Extracts are named after their tables, except for two inherited from the legacy warehouse.
_FILE_NAMES = {
    ENROLMENT_FACT.name: "prior_enrolments",
    DEALER_REJECTS.name: "dealer_quarantine",
}


class Extracts:
    """Reader for warehouse inputs stored as `<name>.parquet` in a single directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def __getitem__(self, spec: FeedSpec | TableSpec) -> DataFrame:
        path = f"{self.data_dir}/{_FILE_NAMES.get(spec.name, spec.name)}.parquet"
        ddl = f"{spec.ddl}, source_file string" if spec is DEALER_FEED else spec.ddl
        return self.spark.read.schema(ddl).parquet(path)

    @cached_property
    def campaigns(self) -> DataFrame:
        return self[RECALL_CAMPAIGNS]

    @cached_property
    def golden(self) -> DataFrame:
        return vehicles.build_golden_vehicles(
            self[VEHICLE_MASTER], self[VEHICLE_OWNERSHIP]
        )

    @cached_property
    def enrolments(self) -> DataFrame:
        return enrolments.get_latest_state(
            enrolments.get_valid_exports(self[ENROLMENT_FEED])
        )

    @cached_property
    def changes(self) -> DataFrame:
        return repairs.get_valid_changes(self[REPAIR_FEED])

    @cached_property
    def orders(self) -> DataFrame:
        return repairs.latest_state(self.changes)

    @cached_property
    def orders_after_mark(self) -> DataFrame:
        return repairs.latest_state(
            self.changes.filter(col("last_modified_date") > REPAIR_WATERMARK)
        )

    @cached_property
    def staged_dealers(self) -> DataFrame:
        return dealers.build_staging_records(
            dealers.filter_files_after(self[DEALER_FEED], DEALER_FILE_WATERMARK)
        )

    @cached_property
    def dealer_versions(self) -> DataFrame:
        return dealers.build_incoming_versions(
            self.staged_dealers, DEALER_LOAD_WATERMARK
        )

    @cached_property
    def current_dealers(self) -> DataFrame:
        return dealers.get_latest_versions(self.dealer_versions)

    def dealer_dimension(self) -> DataFrame:
        empty_dimension = DEALER_DIMENSION.empty(self.spark)
        return dealers.compute_dimension_changes(
            empty_dimension, self.dealer_versions, 0, RUN.now
        )

    def repair_registry(self) -> DataFrame:
        return repairs.new_order_keys(
            self[REPAIR_FEED], REPAIR_REGISTRY.empty(self.spark), 0
        )

    def repair_fact_and_dealers(self) -> tuple[DataFrame, DataFrame]:
        """Return the repair fact after an initial load, and the dealer dimension it references."""
        registry, dimension = run_concurrently(
            self.spark, self.repair_registry, self.dealer_dimension
        )
        orders = repairs.with_keys(self.orders_after_mark, registry)
        return (
            repairs.build_fact_rows(orders, self.campaigns, dimension, self.golden),
            dimension,
        )


class SandboxWarehouse(Warehouse):
    """An empty warehouse in the shared scratch directory, to be populated from extracts."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, scratch_path(spark, "warehouse"))
        self.extracts = Extracts(spark, data_dir)

    def use(self, *specs: TableSpec) -> None:
        """Bind the given extracts so that jobs read them in place."""
        for spec in specs:
            self.bind(spec, self.extracts[spec])

    def copy(self, spec: TableSpec) -> None:
        """Copy an extract into a warehouse table that jobs can modify."""
        self.table(spec).replace(self.extracts[spec], RUN.now)

    def build_lookups(self) -> None:
        """Bind the campaign, golden vehicle and dealer lookup tables used by repair loads."""
        self.use(RECALL_CAMPAIGNS)
        run_concurrently(
            self.spark,
            lambda: self.bind(VEHICLE_GOLDEN, materialize(self.extracts.golden)),
            lambda: self.bind(
                DEALER_DIMENSION, materialize(self.extracts.dealer_dimension())
            ),
        )

    def build_repair_fact(self) -> None:
        """Write the repair fact as it would be after an initial load."""
        fact, _ = self.extracts.repair_fact_and_dealers()
        self.table(REPAIR_FACT).replace(fact, RUN.now)

    def load_repairs(self) -> None:
        """Register all orders and run the initial repair fact load. Requires the lookup tables."""
        repair_jobs.register_orders(self, RUN, self.extracts[REPAIR_FEED])
        orders = repairs.with_keys(
            self.extracts.orders_after_mark, self.read(REPAIR_REGISTRY)
        )
        repair_jobs.merge_orders(self, RUN, orders)

    def deliver(self, feed: FeedSpec) -> DataFrame:
        """Write a feed's full extract to the landing zone as CSV and read the records back."""
        landing = self.landing(feed)
        extract_df = self.extracts[feed]
        if feed is DEALER_FEED:
            landing.write_named(extract_df, col("source_file"))
        else:
            landing.write(extract_df, "extract")
        return landing.read()

    def deliver_in_turns(
        self, feed: FeedSpec, arrival_time: Column, cutoffs: Sequence[date | datetime]
    ) -> Iterator[int]:
        """Write the full extract to the landing zone in batches, yielding the index after each.

        Each row goes in the first batch whose cutoff is after its `arrival_time`. A final batch
        contains all remaining rows.
        """
        batch_index = least(
            *[
                when(arrival_time < cutoff, index)
                for index, cutoff in enumerate(cutoffs)
            ],
            lit(len(cutoffs)),
        )
        landing = self.landing(feed)
        extract_df = self.extracts[feed]
        num_batches = len(cutoffs) + 1
        if feed is DEALER_FEED:
            for index in range(num_batches):
                landing.write_named(
                    extract_df.filter(batch_index == index), col("source_file")
                )
                yield index
        else:
            yield from landing.write_in_turns(extract_df, batch_index, num_batches)
