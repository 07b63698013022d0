"""Batch validation that splits records into accepted and rejected rows."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from recallyard.functions.times import from_micros, to_micros
from recallyard.sources.scratch import materialize_measuring


@dataclass(frozen=True)
class ValidatedBatch:
    """A parsed and validated batch, materialized so that it is cheap to reread.

    `rows` holds every input record plus a `reject_reason`, which is null for accepted records.
    `newest` is the latest event time among accepted records, used as the load's next watermark.
    """

    rows: DataFrame
    total: int
    refusals: int
    newest: datetime | None
    _tracked_rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("reject_reason IS NULL").drop("reject_reason")

    def accepted_after(self, mark: datetime) -> DataFrame:
        """Return accepted records newer than the watermark `mark`, without reparsing timestamps."""
        new_rows = self._tracked_rows.filter(col("_tracked") > to_micros(mark))
        return new_rows.drop("reject_reason", "_tracked")

    @property
    def refused(self) -> DataFrame:
        return self.rows.filter("reject_reason IS NOT NULL")


def validate_batch(
    df: DataFrame, reject_reason: Column, event_time: Column
) -> ValidatedBatch:
    """Validate and count a batch in one pass. Rows with a null `reject_reason` are accepted."""
    validated, metrics = materialize_measuring(
        df.withColumn("reject_reason", reject_reason).withColumn(
            "_tracked", when(col("reject_reason").isNull(), unix_micros(event_time))
        ),
        total=count("*"),
        refusals=count("reject_reason"),
        newest=F.max("_tracked"),
    )
    watermark = None if metrics["newest"] is None else from_micros(metrics["newest"])
    return ValidatedBatch(
        validated.drop("_tracked"),
        metrics["total"],
        metrics["refusals"],
        watermark,
        validated,
    )
