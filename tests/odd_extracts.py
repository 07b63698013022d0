"""Small synthetic extracts covering edge cases: ties, nulls, boundary dates and malformed text.

Values are drawn from short lists, so that rows collide on every key and tie-breaker.
"""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from recallyard import schemas
from recallyard.sources.specs import FeedSpec
from tests.support import day, utc_timestamp

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
EXTRACTS = {
    "prior_enrolments": schemas.ENROLMENT_FACT,
    **{
        spec.name: spec
        for spec in (
            *schemas.FEEDS,
            schemas.CAMPAIGN_DEALERS,
            schemas.RECALL_CAMPAIGNS,
            schemas.VEHICLE_MASTER,
            schemas.VEHICLE_CHANGES,
            schemas.VEHICLE_OWNERSHIP,
            schemas.OWNERSHIP_EXTRACT,
            schemas.BATCH_LOG,
            schemas.REJECT_LOG,
        )
    },
    "dealer_quarantine": schemas.DEALER_REJECTS,
}

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A ",
    'say "hi", twice',
    "two\nlines\r\n",
    "back\\slash\\",
    "～",
    "😀",
]
TEXTS += ["é" * 60, "null", "#\t"]
BAD_DATES = [
    None,
    "",
    "N/A",
    "2024-02-30",
    "2024-03",
    " 2024-03-01",
    "2024-03-01\n",
    "0000-01-01",
]
BAD_TIMES = [None, "", "2024-03-01", "2024-03-01 10:00:00", "2024-03-01T24:00:00"]
BAD_TIMES += ["2024-03-01T10:00:60", "2024-03-01T10:00:00Z"]
NUMBERS = [
    None,
    "0",
    "10",
    "10.000000001",
    "9.5",
    "9.50",
    "11",
    "-3",
    "999999999999.999999999",
]
BAD_NUMBERS = ["", "12,50", "1e3", "+1", ".5", "1.", " 1", "1234567890123", "NaN"]
DAYS = [
    "2023-12-22",
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-02-29",
    "2024-03-31",
]
DAYS += [
    "2024-04-01",
    "2024-05-01",
    "2024-09-30",
    "2024-10-01",
    "2024-12-27",
    "2025-01-01",
]
DAYS += [
    "2025-04-01",
    "2025-04-02",
    "2025-05-28",
    "2025-06-02",
    "2025-06-30",
    "2025-07-02",
]
HISTORY_DAYS = [
    "2012-05-05",
    "2018-01-01",
    "2018-01-31",
    "2018-02-01",
    "2019-12-31",
    "2020-01-31",
]
HISTORY_DAYS += DAYS[1:7] + DAYS[-3:]
TIMES = [
    "2023-12-31T23:59:59",
    "2024-01-01T00:00:00",
    "2024-01-01T00:00:01",
    "2024-01-15T00:00:01",
    "2024-03-10T02:30:00",
    "2024-03-24T02:30:01",
    "2024-06-30T23:59:59",
    "2024-07-01T00:00:00",
    "2024-07-01T04:00:00",
    "2024-11-03T01:30:00",
    "2025-01-01T00:00:00",
    "2025-06-16T12:00:00",
    "2025-06-30T12:00:00",
]
LOAD_DAYS = [
    "2019-12-01",
    "2020-01-01",
    "2020-01-02",
    "2024-01-01",
    "2024-04-01",
    "2025-01-01",
]
FILES = [
    "in/2020/01/01/dealers_20200101.csv",
    "in/2020/01/02/dealers_20200102.csv",
    "in/2024/01/01/dealers_20240101.csv",
    "in/2024/01/02/dealers_202401020915.csv",
    "in/2024/08/01/dealers_20240801.csv",
    "in/2025/02/01/dealers_20250201.csv",
    "in/resent_20240315/dealers.csv",
    "in/manual/dealers_20241345.csv",
    "in/manual/dealers_20210601.csv",
    "_hidden/händler 100%+1:20240601",
]


def write_extract(output_dir, name, rows):
    """Write the named extract as Parquet. Rows are dicts that may omit columns."""
    spec = EXTRACTS[name]
    if isinstance(spec, FeedSpec):
        extra_columns = ["source_file"] if spec is schemas.DEALER_FEED else []
        fields = [(column, pa.string()) for column in (*spec.columns, *extra_columns)]
    else:
        fields = [(field.name, ARROW_TYPES[field.type]) for field in spec.fields]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(fields)), f"{output_dir}/{name}.parquet"
    )


def write_edge_case_extracts(output_dir, seed=1):
    generator = _ExtractGenerator(seed)
    for name in EXTRACTS:
        write_extract(output_dir, name, getattr(generator, name)())


class _ExtractGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.vehicles = [f"V{number}" for number in range(40)] + ["", "V😀", "V～"]
        self.dealers = [f"D{number}" for number in range(40)] + ["D😀", "D～"]
        self.campaigns = [f"C{number}" for number in range(6)]

    def mostly(self, common_values, rare_values, rare_probability=0.08):
        return self.pick(
            rare_values if self.random.random() < rare_probability else common_values
        )

    def dirty(self, ids):
        """Return a random, occasionally malformed ID, with a third of rows skewed to the first."""
        clean_id = self.mostly(ids, ids[:1], 0.33)
        return self.mostly(
            [clean_id], [None, "", "\t ", f" {clean_id} ", clean_id.lower(), "UNKNOWN"]
        )

    def flag(self):
        return self.pick([True, True, False, None])

    def end(self):
        return self.pick([None, day(self.pick(HISTORY_DAYS))])

    def repeated(self, rows):
        rows += self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def versions(self):
        pairs = [
            (vehicle, day(start)) for vehicle in self.vehicles for start in HISTORY_DAYS
        ]
        return enumerate(self.random.sample(pairs, 130), start=1)

    def recall_campaigns(self):
        statuses = ["ACTIVE", "ACTIVE", "active", "CLOSED", None, "ACTIVE", "ACTIVE"]
        return [
            {
                "campaign_key": 20 - index,
                "campaign_id": f"C{index}",
                "campaign_description": self.pick(TEXTS),
                "campaign_status": status,
            }
            for index, status in enumerate(statuses)
        ]

    def change(self, order_id, campaign_vehicle):
        time_index = self.random.randrange(len(TIMES))
        extracted_at = self.mostly(
            TIMES[time_index : time_index + 1], TIMES[time_index:], 0.3
        )
        return {
            "repair_order_id": order_id,
            "campaign_id": self.mostly(campaign_vehicle[:1], [None, "C1"]),
            "vehicle_id": campaign_vehicle[1],
            "dealer_id": self.dirty(self.dealers),
            "technician_id": self.pick(TEXTS),
            "repair_status": self.mostly(
                ["COMPLETED"],
                ["OPEN", "IN_PROGRESS", "CANCELLED", "completed", None],
                0.45,
            ),
            "qc_pass_flag": self.mostly(["Y"], ["N", "y", "", None], 0.35),
            "repair_start_date": self.mostly(DAYS, BAD_DATES, 0.04),
            "repair_end_date": self.mostly([*DAYS, None, None], BAD_DATES, 0.04),
            "parts_cost": self.mostly(NUMBERS, BAD_NUMBERS, 0.04),
            "labour_hours": self.mostly(NUMBERS[:-1], BAD_NUMBERS, 0.04),
            "last_modified_date": self.mostly([TIMES[time_index]], BAD_TIMES, 0.04),
            "extract_timestamp": self.mostly([extracted_at], [None] * 6 + BAD_TIMES),
        }

    def repair_feed(self):
        orders = [None, "", *(f"R{number}" for number in range(220))]
        pairs = {
            order: (self.dirty(self.campaigns), self.dirty(self.vehicles))
            for order in orders
        }
        changed_orders = [self.mostly(orders, ["R0"], 0.2) for _ in range(900)]
        return self.repeated(
            [self.change(order, pairs[order]) for order in changed_orders]
        )

    def export(self):
        return {
            "vehicle_id": self.dirty(self.vehicles),
            "campaign_id": self.dirty(self.campaigns),
            "enrolment_status": self.pick(
                ["ELIGIBLE", "ENROLLED", "EXCLUDED", "excluded", "", None]
            ),
            "enrolment_date": self.mostly(DAYS, BAD_DATES),
            "exclusion_reason": self.pick(TEXTS),
            "source_system": self.pick(TEXTS),
            "extract_date": self.mostly(DAYS, BAD_DATES),
        }

    def enrolment_feed(self):
        return self.repeated([{}, *(self.export() for _ in range(400))])

    def dealer_record(self, index):
        parent_id = self.dealers[max(index - 1, 0)]
        return {
            "dealer_id": self.mostly(
                [self.dealers[index]], [self.dirty(self.dealers)], 0.35
            ),
            "dealer_name": self.mostly(["Garage"], TEXTS, 0.3),
            "region_code": self.mostly(["N"], ["S", "", None], 0.3),
            "parent_dealer_id": self.mostly(
                [parent_id], [None, "", "GONE", f"D{index + 2}"], 0.25
            ),
            "address_line_2": self.pick(TEXTS),
            "city": self.pick(TEXTS),
            "phone": self.mostly(
                [None, "12-34-56"], [f"+9 (000) 00-{index // 2}"], 0.2
            ),
            "email": self.mostly(
                [None, "none"], [f" {self.pick('aAÉé')}{index // 3}@x.example"], 0.2
            ),
            "load_date": self.mostly(LOAD_DAYS, BAD_DATES),
            "source_file": self.pick(FILES),
        }

    def dealer_feed(self):
        return self.repeated(
            [self.dealer_record(n % len(self.dealers)) for n in range(400)]
        )

    def campaign_dealers(self):
        return [
            {
                "campaign_id": self.dirty(self.campaigns),
                "dealer_id": self.dirty(self.dealers),
                "region_code": self.pick(["N", "N", "S", None]),
            }
            for _ in range(250)
        ]

    def build(self):
        return {
            "make": self.pick(["Alpha", "Alpha ", None]),
            "model": self.pick(TEXTS[:4]),
            "model_year": self.pick([0, 2020, None]),
            "build_date": self.end(),
            "recall_eligible_flag": self.flag(),
        }

    def vehicle_master(self):
        return [
            self.build()
            | {
                "vehicle_key": key,
                "vehicle_id": vehicle,
                "effective_from": start,
                "effective_to": self.end(),
                "is_current": self.flag(),
                "loaded_at": utc_timestamp(self.pick(TIMES)),
            }
            for key, (vehicle, start) in self.versions()
        ]

    def vehicle_changes(self):
        changes = [
            self.build()
            | {
                "vehicle_id": self.dirty(self.vehicles),
                "effective_from": self.mostly([day(self.pick(HISTORY_DAYS))], [None]),
                "extracted_at": self.pick([None, utc_timestamp(TIMES[-1])]),
            }
            for _ in range(70)
        ]
        return self.repeated(changes)

    def tenure(self):
        return {
            "owner_type": self.pick(["PRIVATE", "FLEET", None]),
            "ownership_end_date": self.end(),
            "registration_number": self.pick(TEXTS),
            "registration_country": self.pick(["XA", "😀😀😀😀😀", "XA    ", None]),
        }

    def vehicle_ownership(self):
        return [
            self.tenure()
            | {
                "ownership_key": key,
                "vehicle_id": vehicle,
                "current_owner_customer_key": self.pick([1, 1, 2, 3, 4, None]),
                "ownership_start_date": start,
                "is_current_owner": self.flag(),
                "loaded_at": utc_timestamp(self.pick(TIMES)),
            }
            for key, (vehicle, start) in self.versions()
        ]

    def ownership_extract(self):
        intervals = [
            self.tenure()
            | {
                "vehicle_id": self.dirty(self.vehicles),
                "customer_key": self.pick([1, 9, None]),
                "ownership_start_date": self.mostly(
                    [day(self.pick(HISTORY_DAYS))], [None]
                ),
            }
            for _ in range(160)
        ]
        return self.repeated(intervals)

    def prior_enrolments(self):
        pairs = [
            (campaign, vehicle)
            for campaign in range(15, 22)
            for vehicle in range(1, 135)
        ]
        return [
            {
                "campaign_vehicle_key": key * 3,
                "campaign_key": campaign,
                "vehicle_golden_key": vehicle,
                "enrolment_date": day(self.pick(DAYS)),
                "status": self.pick(["PENDING", "ENROLLED", "COMPLETED", None]),
                "appointment_key": self.pick([None, 7]),
                "days_to_repair": self.pick([None, 2.0]),
                "repair_completion_date": self.end(),
                "last_modified_at": utc_timestamp(self.pick(TIMES)),
            }
            for key, (campaign, vehicle) in enumerate(self.random.sample(pairs, 500))
        ]

    def batch_log(self):
        def random_timestamp(low, high):
            return utc_timestamp(TIMES[4]) + timedelta(
                seconds=self.random.randint(low, high) * 0.75
            )

        return [
            {
                "batch_id": batch_id,
                "batch_name": self.pick(["load", "load", "Load", ""]),
                "start_time": random_timestamp(0, 20),
                "end_time": self.mostly([random_timestamp(5, 30)], [None]),
                "status": self.pick(["FAILED", "FAILED", "failed", "SUCCESS", None]),
                "rows_extracted": self.pick([5, 6, None]),
                "rows_loaded": 5,
                "rows_rejected": self.pick([0, 1, 1, None]),
                "run_date": day(
                    self.pick(["2024-07-01", "2024-07-02", "2025-07-01", "2025-08-01"])
                ),
            }
            for batch_id in range(150)
        ]

    def payload(self, record):
        encoded = json.dumps(record, ensure_ascii=self.pick([True, False])).encode()
        malformed = [
            None,
            b"",
            b"{}",
            b"null",
            encoded[:-1],
            encoded + b"x",
            b"[" + encoded + b"]",
        ]
        return self.mostly(
            [encoded], [*malformed, b'{"vehicle_id": "V1", "note": "\xff"}'], 0.25
        )

    def reject(self, reject_id):
        times = [
            "2025-01-02T23:59:59",
            "2025-01-03T00:00:00",
            "2025-06-01",
            "2025-07-01",
        ]
        return {
            "reject_id": reject_id,
            "rejected_at": utc_timestamp(self.pick(times)),
            "reprocessed_flag": self.pick([True, False, None]),
            "reprocessed_at": self.pick([None, utc_timestamp(TIMES[-1])]),
        }

    def refused_change(self):
        campaign_vehicle = (self.dirty(self.campaigns), self.dirty(self.vehicles))
        return self.change(f"R{self.random.randrange(150, 260)}", campaign_vehicle)

    def refused_record(self, source_table):
        if source_table == "repair_feed":
            overrides = [
                {},
                {"parts_cost": "12,50"},
                {"repair_start_date": "29.02.2024"},
            ]
            return self.refused_change() | self.pick(overrides)
        if source_table == "dealer_feed":
            overrides = [{}, {"load_date": "15.03.2024"}, {"load_date": "30.02.2024"}]
            return self.dealer_record(self.random.randrange(40)) | self.pick(overrides)
        return self.export()

    def reject_log(self):
        tables = ["enrolment_feed", "repair_feed", "dealer_feed"] * 150 + [
            "Enrolment_Feed"
        ] * 20
        return [
            self.reject(reject_id)
            | {
                "batch_id": self.mostly(range(300), [None]),
                "source_system": "TEST",
                "source_table": table,
                "reject_reason": self.pick(TEXTS),
                "raw_row_data": self.payload(self.refused_record(table)),
            }
            for reject_id, table in enumerate(tables)
        ]

    def dealer_quarantine(self):
        changes = self.repeated([self.refused_change() for _ in range(800)])
        return [
            self.reject(index * 2) | {"raw_row_data": self.payload(change)}
            for index, change in enumerate(changes)
        ]
