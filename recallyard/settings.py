"""Business constants for the warehouse."""

from datetime import UTC, datetime

# Initial watermark for each incremental load, used until one is stored. A load reads rows
# strictly after its watermark, and dates are treated as midnight.
DEFAULT_WATERMARKS = {
    "ownership_extract": datetime(2018, 1, 1, tzinfo=UTC),
    "dealer_files": datetime(2020, 1, 1, tzinfo=UTC),
    "dealer_feed": datetime(2020, 1, 1, tzinfo=UTC),
    "enrolment_feed": datetime(2024, 1, 1, tzinfo=UTC),
    "repair_feed": datetime(2024, 1, 1, tzinfo=UTC),
}

# Registries assign surrogate keys above these values; lower keys are reserved for legacy systems.
DEALER_KEY_FLOOR = 1000
REPAIR_KEY_FLOOR = 100000

# Lookback period, in days, within which a windowed merge matches existing rows to update.
OWNERSHIP_WINDOW_DAYS = 180
ENROLMENT_WINDOW_DAYS = 90
REPAIR_WINDOW_DAYS = 60

# Hash and range partitioning for tables without a partition date. Neither value can change once
# data is loaded, so size large warehouses up front: about one bucket per GB of repair registry.
ID_BUCKETS = 8
KEYS_PER_RANGE = 2_000_000

# Annual holidays as (month, day), and the month in which the fiscal year starts.
HOLIDAYS = ((1, 1), (5, 1), (12, 25), (12, 26))
FIRST_FISCAL_MONTH = 4


class Provenance:
    """Labels stored in `source_system` and `source_table`. Downstream reports filter on them."""

    VEHICLE_MASTER = "ORACLE_WH"
    OWNERSHIP = "SQL_SERVER_DW"
    DEALER_DIMENSION = "ORACLE_DW"
    DEALER_FILES = "EXT_DEALER_MASTER"
    DEALER_STAGING = "STG_DEALER_MASTER"
    GOLDEN_REFRESH = "PKG_MERGE_VEHICLE_GOLDEN"
    ENROLMENT_EXPORT = "SSIS_STREAM_B_DATAFORM"
    REPAIR_CHANGES = "SERVICE_SCHED_OLTP"
    WAREHOUSE = "DATAFORM"
    ASSIGNMENTS = "dealer_assignment_check"
