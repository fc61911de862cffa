"""Test data generators. All names, contact details, amounts and corrupted text are synthetic."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TABLES, TRANSACTIONS
from ledgerwake.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, to_epoch_ms
from ledgerwake.operators.frames import create_literal_df
from ledgerwake.schema import MESSAGE_SCHEMA, RAW_SCHEMA, Kind, SourceTable
from ledgerwake.sources import exports

SCHEMAS = {
    **{f"src_{table.name}": table.schema for table in TABLES},
    **{f"{table.name}_raw": RAW_SCHEMA for table in TABLES},
    "archived_transactions": TRANSACTIONS.schema,
    "cdc_messages": MESSAGE_SCHEMA,
    "landing_lines": exports.LANDING_LINE_SCHEMA,
    "postings": exports.POSTING_SCHEMA,
    "write_requests": exports.WRITE_REQUEST_SCHEMA,
    "reject_repairs": exports.REPAIR_SCHEMA,
    "job_runs": exports.JOB_RUN_SCHEMA,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
}
JANUARY_START_MS = to_epoch_ms(datetime(2026, 1, 1))
NON_OBJECT_PAYLOADS = [
    "",
    "  ",
    "null",
    "[1, 2]",
    '"text"',
    "7",
    '{"op": "c',
    "{'op': 1}",
    "{} {}",
    "{}]",
]


def at(epoch_ms: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)


def make_raw_df(
    spark: SparkSession, *events: tuple[str | None, int | None, dict]
) -> DataFrame:
    """Build a raw CDC DataFrame from (op, source timestamp, row image) tuples.

    Offsets and ingestion timestamps follow the input order.
    """
    records = [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "op": op,
            "before_json" if op == "d" else "after_json": json.dumps(image),
            "source_ts_ms": source_ts_ms,
            "ingested_at": at(JANUARY_START_MS + offset).isoformat(),
        }
        for offset, (op, source_ts_ms, image) in enumerate(events)
    ]
    return create_literal_df(spark, records, RAW_SCHEMA)


@contextmanager
def unreadable(*directories: str) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in the given directories so that any read fails."""
    paths = [Path(directory.removeprefix("file:")) for directory in directories]
    contents = {
        file: file.read_bytes() for path in paths for file in path.rglob("*.parquet")
    }
    assert contents
    try:
        for file, content in contents.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def write_export(output_dir: Path, **rows: list[dict]) -> str:
    """Write an export with the given rows per table, leaving unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        columns = [column.split() for column in schema.split(", ")]
        arrow_schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns]
        )
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), arrow_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_export(output_dir: Path, seed: int) -> str:
    """Write an export with low-cardinality keys, timestamps and amounts to force collisions."""
    generator = EdgeCaseRowGenerator(seed)
    return write_export(
        output_dir,
        **{f"src_{table.name}": generator.source_rows(table) for table in TABLES},
        customers_raw=generator.raw_rows(CUSTOMERS, 250),
        accounts_raw=generator.raw_rows(ACCOUNTS, 500),
        transactions_raw=generator.raw_rows(TRANSACTIONS, 900),
        cdc_messages=generator.messages(300),
        landing_lines=generator.landing_lines(),
        postings=generator.postings(120),
        write_requests=generator.write_requests(900),
        job_runs=generator.job_runs(),
    )


class EdgeCaseRowGenerator(Random):
    KEYS = {"customer_id": 30, "account_id": 40, "transaction_id": 300}
    # Offsets from midnight that fall on both sides of the time thresholds used by queries.
    NUDGES_MS = (
        0,
        0,
        1,
        -1,
        5000,
        5001,
        -5000,
        5 * MINUTE_MS,
        10 * MINUTE_MS - 1,
        30 * MINUTE_MS,
    )
    MONEY = (0, 10, -10, 20.0, -20.0, "10.00", 10.005, -0.004)
    ODD_MONEY = (
        "n/a",
        "",
        "NaN",
        "1e2",
        "1,5",
        1e15,
        999999999999.994,
        "999999999999.995",
        True,
    )
    ODD_IDS = ("none", "", 2**63, "1.5", [1], -3)
    ODD_TIMES = (
        "2026-01-08T00:00:00",
        "2026-01-07 23:59:59.9999999",
        "2026-02-30T00:00:00",
        "?",
    )
    TEXTS = {
        "phone": ("555-010-0001", "(555) 0100001", "12-34"),
        "currency": ("USD", "USD", "USD", "usd", "€€€"),
        "merchant": ("Café Ünë", " café ünë ", "", " ", "Shop 🥐", *"abcdefghijkl"),
    }

    def rarely(self, probability: float = 0.04) -> bool:
        return self.random() < probability

    def key(self, name: str) -> int:
        return 1 if self.rarely(0.3) else self.randint(1, self.KEYS[name])

    def millis(
        self, days: tuple[int, ...] = (-1, 0, 5, 7, 9, 11, 13, 14, 16, 20)
    ) -> int:
        return (
            JANUARY_START_MS + self.choice(days) * DAY_MS + self.choice(self.NUDGES_MS)
        )

    def text(self, name: str, allowed: tuple[str, ...]) -> str:
        if name == "email":
            return self.choice(["{}@example.test", " {}@EXAMPLE.test ", "{}"]).format(
                self.randint(1, 900)
            )
        if name == "phone" and not self.rarely():
            return f"555-{self.randint(1, 2000):07d}"
        return self.choice(
            allowed or self.TEXTS.get(name, ("Ada", "Ada", "Ada", 'Zoë "Z"\n', ""))
        )

    def image(self, table: SourceTable, omit: float = 0.02) -> dict:
        image = {}
        for field in table.fields:
            if self.rarely(0.02 if field.kind is Kind.ID else omit):
                continue
            match field.kind:
                case Kind.ID:
                    key = self.key(field.name)
                    typical = key
                    edge_cases = (str(key), self.randint(1000, 9999), *self.ODD_IDS)
                case Kind.MONEY:
                    typical = self.choice(self.MONEY)
                    edge_cases = self.ODD_MONEY
                case Kind.DATE:
                    typical = self.choice((-400, 9000))
                    edge_cases = ("?",)
                case Kind.TIME:
                    epoch_ms = self.millis()
                    typical = epoch_ms * 1000
                    edge_cases = (epoch_ms // 1000, epoch_ms, *self.ODD_TIMES)
                case _:
                    typical = self.text(field.name, field.allowed)
                    edge_cases = ("é" * 201, 12345, {"a": 1})
            image[field.name] = (
                self.choice((None, *edge_cases)) if self.rarely() else typical
            )
        if self.rarely():
            image["extra"] = self.choice([{table.key: 1}, [], False, "free text"])
        return image

    def image_text(self, table: SourceTable, omit: float = 0.02) -> str | None:
        if self.rarely(0.03):
            return self.choice([None, *NON_OBJECT_PAYLOADS])
        return json.dumps(self.image(table, omit), ensure_ascii=self.rarely(0.5))

    def op(self) -> str | None:
        return (
            self.choice([None, "x", "D"]) if self.rarely() else self.choice("rcccuuud")
        )

    def source_rows(self, table: SourceTable) -> list[dict]:
        def generate_value(field) -> object:
            match field.kind:
                case Kind.ID:
                    return self.key(field.name)
                case Kind.MONEY:
                    return Decimal(
                        self.choice(("0.00", "10.00", "10.01", "-999999999999.99"))
                    )
                case Kind.DATE:
                    return date(1969, 12, 31)
                case Kind.TIME:
                    # The second timestamp falls in a DST gap in New York, the test session time zone.
                    return self.choice(
                        [at(self.millis()), datetime(2026, 3, 8, 2, 30, 0, 1)]
                    )
            is_null = not field.required and self.rarely(0.3)
            return None if is_null else self.text(field.name, field.allowed)

        return [
            {
                **{field.name: generate_value(field) for field in table.fields},
                table.key: key,
            }
            for key in range(1, self.KEYS[table.key], 2)
        ]

    def raw_rows(self, table: SourceTable, rows: int) -> list[dict]:
        records, offset = [], 0
        for _ in range(rows):
            offset += self.choice((2, 70_000)) if self.rarely() else 1
            op, source_ts_ms = self.op(), self.millis()
            delay_ms = self.choice((0, 0, 0, 0.5, 1000, -1000, 2 * DAY_MS, 7 * DAY_MS))
            metadata = {
                "msg_offset": offset,
                "msg_partition": int(self.rarely(0.2)),
                "ingested_at": at(source_ts_ms + delay_ms),
            }
            change = {
                "op": op,
                "after_json": (
                    self.image_text(table) if op != "d" or self.rarely() else None
                ),
                "before_json": self.image_text(table) if op in ("u", "d") else None,
                "source_ts_ms": None if self.rarely(0.02) else source_ts_ms,
            }
            if records and self.rarely(0.2):
                updated_fields = self.choice([[], ["ingested_at"], list(metadata)])
                records.append(
                    self.choice(records)
                    | {name: metadata[name] for name in updated_fields}
                )
            else:
                records.append(change | metadata)
        return records

    def envelope(self, table: SourceTable, timestamp_field: str) -> dict:
        op = self.op()
        epoch_ms = self.millis((13, 20, 21, 25))
        envelope = {
            "op": op,
            "after": self.image(table) if op != "d" else None,
            "before": self.image(table) if op in ("u", "d") else None,
            timestamp_field: (
                self.choice([None, str(epoch_ms), "soon"])
                if self.rarely(0.1)
                else epoch_ms
            ),
        }
        if self.rarely(0.1):
            envelope["after"] = self.choice(
                [json.dumps({table.key: 1}), "text", [1], 5]
            )
        return {name: value for name, value in envelope.items() if not self.rarely()}

    def messages(self, rows: int) -> list[dict]:
        records = []
        for offset in range(rows):
            table = self.choice(TABLES)
            value = self.envelope(table, "ts_ms")
            if self.rarely(0.3):
                edge_case_payloads = [None, "ping", json.dumps(value), [value], {}]
                value = {
                    "payload": (
                        self.choice(edge_case_payloads) if self.rarely(0.3) else value
                    )
                }
            edge_case_values = [
                None,
                b"{}",
                b" null\n",
                b'{"op": "\xff"}',
                *map(str.encode, NON_OBJECT_PAYLOADS),
            ]
            encoded = (
                self.choice(edge_case_values)
                if self.rarely(0.2)
                else json.dumps(value).encode()
            )
            records.append(
                {
                    "topic": f"{table.topic}_tmp" if self.rarely() else table.topic,
                    "msg_partition": self.randint(0, 1),
                    "msg_offset": offset,
                    "msg_value": encoded,
                    "msg_ts": at(self.millis((24, 25, 26, 27)) + self.choice((0, 0.5))),
                }
            )
        return records

    def landing_lines(self) -> list[dict]:
        offsets = count()

        def generate_line(table: SourceTable) -> str:
            if self.rarely(0.2):
                return self.choice(["{}", *NON_OBJECT_PAYLOADS])
            ingested_at = at(self.millis((21, 22))).isoformat() + self.choice(
                ("+00:00", "-05:30", "Z")
            )
            metadata = {
                "ingested_at": ingested_at,
                "partition": 0,
                "offset": next(offsets),
            }
            text = json.dumps(self.envelope(table, "source_ts_ms") | metadata)
            return text + self.choice(("", "\r"))

        partition_dirs = (
            "dt=2026-01-21",
            "dt=2026-01-22",
            "dt=2026-01-23",
            "dt=2026-13-45",
            "misc",
        )
        files = {
            f"{table.name}/{partition_dir}/{name}": [
                generate_line(table) for _ in range(self.randint(1, 12))
            ]
            for table in TABLES
            for partition_dir in partition_dirs
            for name in ("plain.jsonl", "a+b [1] 50%.jsonl")
            if (table, partition_dir) != (CUSTOMERS, "dt=2026-01-22")
        }
        files["accounts/dt=2026-01-22/again.jsonl"] = files[
            "accounts/dt=2026-01-21/plain.jsonl"
        ]
        files["accounts/dt=2026-01-22/blank.jsonl"] = ["", " \t"]
        files["accounts/dt=2026-01-22/broken.jsonl"] = ["<error>", "</error>"]
        files["accounts_old/dt=2026-01-22/foreign.jsonl"] = ["{}"]
        return [
            {
                "file_path": path,
                "line_no": line_no,
                "line_text": text,
                "landed_at": at(self.millis((20, 21))),
            }
            for path, lines in files.items()
            for line_no, text in reversed(list(enumerate(lines, 1)))
        ]

    def postings(self, rows: int) -> list[dict]:
        records = [
            {
                "posting_id": posting_id,
                "account_id": self.key("account_id"),
                "transaction_type": self.choice((None, "PAYMENT")),
                "delta": self.choice(
                    [None, *map(Decimal, ("0", "0.10", "-999999999999.99"))]
                ),
                "posted_at": at(self.millis((28,))),
            }
            for posting_id in range(rows)
        ]
        return records + self.choices(records, k=rows // 5)

    def write_requests(self, rows: int) -> list[dict]:
        request_ids = self.sample(range(10**12), rows)
        return [
            {
                "request_id": request_id,
                "table_name": "ledger" if self.rarely(0.02) else table.name,
                "verb": self.choice(
                    ("insert",) * 8 + ("update",) * 5 + ("delete",) * 3 + ("?",)
                ),
                "row_json": self.image_text(table, omit=0.12),
                "requested_at": at(self.millis((28,)) + 0.9),
            }
            for request_id, table in zip(request_ids, self.choices(TABLES, k=rows))
        ]

    def job_runs(self) -> list[dict]:
        start_times_ms = [self.millis() for _ in range(60)]
        start_times_ms += [
            self.millis((20, 21)) + self.choice((0, HOUR_MS)) for _ in range(30)
        ]
        return [
            {
                "run_id": run_id,
                "job_name": self.choice(("refresh", "snapshot")),
                "run_date": at(start_ms).date(),
                "attempt": 1,
                "started_at": at(start_ms),
                "succeeded": not self.rarely(0.2),
            }
            for run_id, start_ms in enumerate(start_times_ms)
        ]
