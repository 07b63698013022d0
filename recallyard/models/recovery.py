"""Revalidation of quarantined rows after correcting common formatting errors.

Each check takes a quarantine table and returns the `OUTCOME_COLUMNS` and the corrected record for
every open reject that it applies to.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, least, lit, translate, when

from recallyard.functions.payload import decode_payload
from recallyard.functions.text import (
    first_matching_label,
    strict_date,
    tidy_id,
    normalize_dotted_date,
)
from recallyard.functions.times import utc_day
from recallyard.models import dealers, repairs
from recallyard.models.rejects import (
    ASSIGNMENT_PROBLEMS,
    flag_assignment_problems,
    is_open,
)
from recallyard.operators.joins import join_dimension
from recallyard.schemas import DEALER_FEED, ENROLMENT_FEED, REPAIR_FEED
from recallyard.settings import Provenance
from recallyard.sources.specs import FeedSpec

_STORED_COLUMNS = ("reject_id", "rejected_at", "reprocessed_flag", "reprocessed_at")
OUTCOME_COLUMNS = (*_STORED_COLUMNS, "outcome")

_ID_COLUMNS = ("campaign_id", "dealer_id", "vehicle_id")


@dataclass(frozen=True)
class KnownIds:
    """Reference data for checking a repair's ids: campaigns, current dealers and golden vehicles."""

    campaigns: DataFrame
    dealers: DataFrame
    vehicles: DataFrame

    def flag(self, changes: DataFrame) -> DataFrame:
        """Add a `resolves` flag that is true when all three ids exist in the reference data."""
        for name, reference in zip(
            _ID_COLUMNS, (self.campaigns, self.dealers, self.vehicles)
        ):
            changes = _flag_known(changes, reference, [name], f"known_{name}")
        return changes.withColumn(
            "resolves", least(*[f"known_{name}" for name in _ID_COLUMNS])
        )


def is_recovered() -> Column:
    """Return whether a reject passed revalidation."""
    return col("outcome") == "RECOVERED"


def recheck_exports(
    rejects: DataFrame, master: DataFrame, campaigns: DataFrame, now: datetime
) -> DataFrame:
    """Revalidate enrolment exports, using the rejection date if there is no valid extract date."""
    extract_date = coalesce(
        strict_date(col("extract_date")), utc_day(col("rejected_at"))
    )
    exports = _decode_open_rejects(
        _filter_by_feed(rejects, ENROLMENT_FEED), ENROLMENT_FEED
    ).withColumns(
        {
            "enrolment_date": strict_date(col("enrolment_date")),
            "extract_date": extract_date,
        }
    )
    flagged = _flag_known(exports, master, ["vehicle_id"], "known_vehicle")
    flagged = _flag_known(flagged, campaigns, ["campaign_id"], "known_campaign")
    failure_conditions = {
        "UNKNOWN_VEHICLE": ~col("known_vehicle"),
        "UNKNOWN_CAMPAIGN": ~col("known_campaign"),
        "BAD_DATE": col("enrolment_date").isNull(),
    }
    return _with_outcome(flagged, failure_conditions, now).select(
        *OUTCOME_COLUMNS, *ENROLMENT_FEED.columns
    )


def recheck_assignments(
    rejects: DataFrame, known_ids: KnownIds, listings: DataFrame, now: datetime
) -> DataFrame:
    """Revalidate repair changes rejected for their dealer assignment against current listings."""
    changes = repairs.convert_leniently(_decode_open_rejects(rejects, REPAIR_FEED))
    flagged = known_ids.flag(
        flag_assignment_problems(changes, known_ids.dealers, listings)
    )
    failure_conditions = {
        "INVALID": ~col("well_formed"),
        **{code: col("reject_code") == code for code in ASSIGNMENT_PROBLEMS},
        "UNRESOLVED": ~col("resolves"),
    }
    return _with_outcome(flagged, failure_conditions, now).select(
        *OUTCOME_COLUMNS, *REPAIR_FEED.columns
    )


def recheck_changes(
    rejects: DataFrame, feed_state: DataFrame, known_ids: KnownIds, now: datetime
) -> DataFrame:
    """Revalidate malformed repair changes after normalizing dotted dates and decimal commas.

    A change is superseded if `feed_state` has one for the same order with an equal or later
    `last_modified_date`.
    """
    corrections = {
        name: normalize_dotted_date(col(name))
        for name in ("repair_start_date", "repair_end_date")
    }
    corrections |= {
        name: translate(name, ",", ".") for name in ("parts_cost", "labour_hours")
    }
    corrected = _decode_open_rejects(
        _filter_by_feed(rejects, REPAIR_FEED), REPAIR_FEED
    ).withColumns(corrections)
    feed_timestamps = feed_state.selectExpr(
        "repair_order_id", "last_modified_date AS fed_at"
    )
    joined = join_dimension(
        repairs.convert_leniently(corrected),
        feed_timestamps,
        ["repair_order_id"],
        "left",
    )
    failure_conditions = {
        "INVALID": ~col("well_formed"),
        "SUPERSEDED": expr("fed_at >= last_modified_date"),
        "UNRESOLVED": ~col("resolves"),
    }
    return _with_outcome(known_ids.flag(joined), failure_conditions, now).select(
        *OUTCOME_COLUMNS, "source_table", *REPAIR_FEED.columns
    )


def recheck_records(rejects: DataFrame, staged: DataFrame, now: datetime) -> DataFrame:
    """Revalidate dealer records, normalizing dotted load dates and parsing them into `load_day`.

    A record is superseded if one with the same dealer and load date has since been staged.
    """
    # The staging load sets `source_table` to its target table and records the landed file.
    is_staging_reject = (col("source_table") == Provenance.DEALER_STAGING) & col(
        "landed_file"
    ).isNotNull()
    records = (
        _decode_open_rejects(
            rejects.filter(
                is_staging_reject | (col("source_table") == DEALER_FEED.name)
            ),
            DEALER_FEED,
        )
        .withColumn("load_date", normalize_dotted_date(col("load_date")))
        .withColumn("load_day", strict_date(col("load_date")))
    )
    staged_dates = staged.withColumnRenamed("load_date", "load_day")
    flagged = _flag_known(records, staged_dates, ["dealer_id", "load_day"], "is_staged")
    failure_conditions = {
        "INVALID": ~dealers.is_valid(),
        "SUPERSEDED": col("is_staged"),
    }
    return _with_outcome(flagged, failure_conditions, now).select(
        *OUTCOME_COLUMNS, "source_table", "load_day", *DEALER_FEED.columns
    )


def _filter_by_feed(rejects: DataFrame, feed: FeedSpec) -> DataFrame:
    return rejects.filter(col("source_table") == feed.name)


def _decode_open_rejects(rejects: DataFrame, feed: FeedSpec) -> DataFrame:
    """Decode open reject payloads into string columns, normalize ids and add a `readable` flag."""
    record = decode_payload(col("raw_row_data"), feed.columns).alias("record")
    return (
        rejects.filter(is_open())
        .select(*_STORED_COLUMNS, lit(feed.name).alias("source_table"), record)
        .selectExpr("* EXCEPT (record)", "record IS NOT NULL AS readable", "record.*")
        .withColumns(
            {name: tidy_id(col(name)) for name in _ID_COLUMNS if name in feed.columns}
        )
    )


def _flag_known(
    df: DataFrame, reference: DataFrame, keys: list[str], flag_column: str
) -> DataFrame:
    """Flag rows whose keys exist in `reference`, which is deduplicated to avoid join fan-out."""
    distinct_keys = (
        reference.select(*keys).distinct().withColumn(flag_column, lit(True))
    )
    return join_dimension(df, distinct_keys, keys, "left").fillna(False, [flag_column])


def _with_outcome(
    df: DataFrame, failure_conditions: Mapping[str, Column], now: datetime
) -> DataFrame:
    """Add the first matching `outcome` and mark recovered or superseded rejects as reprocessed."""
    outcomes = {
        "UNREADABLE": ~col("readable"),
        **failure_conditions,
        "RECOVERED": lit(True),
    }
    is_closed = col("outcome").isin("RECOVERED", "SUPERSEDED")
    return df.withColumn("outcome", first_matching_label(outcomes)).withColumns(
        {
            "reprocessed_flag": when(is_closed, True).otherwise(
                col("reprocessed_flag")
            ),
            "reprocessed_at": when(is_closed, now).otherwise(col("reprocessed_at")),
        }
    )
