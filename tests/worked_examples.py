"""Small synthetic input datasets and hand-calculated expected results for query tests."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal as D
from typing import NamedTuple

from ledgerwake.banking import ACCOUNTS, CUSTOMERS
from ledgerwake.functions.times import to_epoch_ms


class Example(NamedTuple):
    """A query test case that compares ``columns`` (all if empty) on rows matching ``where``."""

    query: str
    tables: dict[str, list[dict]]
    rows: list[tuple]
    columns: str = ""
    where: str = "true"


def jan(day: int, ms: float = 0) -> datetime:
    return datetime(2026, 1, 1) + timedelta(days=day - 1, milliseconds=ms)


def text(image: dict | str | None) -> str | None:
    return json.dumps(image) if isinstance(image, dict) else image


def event(op, changed_at, after=None, before=None, arrived=None, **fields) -> dict:
    images = {"after_json": text(after), "before_json": text(before)}
    timestamps = {
        "source_ts_ms": changed_at and to_epoch_ms(changed_at),
        "ingested_at": arrived or changed_at,
    }
    return {"op": op, **images, **timestamps, **fields}


def log(*events: dict) -> list[dict]:
    return [
        {"msg_partition": 0, "msg_offset": offset} | record
        for offset, record in enumerate(events)
    ]


def account(key, balance=None, **fields) -> dict:
    return {"account_id": key, "balance": balance, **fields}


def customer(key, **fields) -> dict:
    return {"customer_id": key, **fields}


def payment(key, account_id=None, amount=None, status="COMPLETED", **fields) -> dict:
    return dict(
        transaction_id=key,
        account_id=account_id,
        amount=amount,
        status=status,
        **fields,
    )


def make_write_requests(*writes: tuple[str, str, dict | str]) -> list[dict]:
    return [
        dict(
            request_id=n,
            verb=verb,
            table_name=table,
            row_json=text(row),
            requested_at=jan(29),
        )
        for n, (verb, table, row) in enumerate(writes)
    ]


def messages(*values: str) -> list[dict]:
    metadata = {"topic": ACCOUNTS.topic, "msg_partition": 0, "msg_ts": jan(25)}
    return [
        {**metadata, "msg_offset": offset, "msg_value": value.encode()}
        for offset, value in enumerate(values)
    ]


def file(path: str, *lines: str, landed: datetime = jan(22)) -> list[dict]:
    return [
        dict(file_path=path, line_no=n, line_text=line, landed_at=landed)
        for n, line in enumerate(lines, 1)
    ]


def make_refresh_runs(*start_times: datetime) -> list[dict]:
    runs = [(start, True) for start in start_times] + [(jan(1, 1), False)]
    return [
        dict(
            run_id=n,
            job_name="refresh",
            run_date=start.date(),
            started_at=start,
            succeeded=succeeded,
        )
        for n, (start, succeeded) in enumerate(runs)
    ]


TRUNCATED_ARRAY = (
    '{"op":"c","after":{"account_id":1}},{"op":"c","after":{"account_id":2}}]'
)
EXTREME_NUMBERS_IMAGE = (
    '{"account_id": 3, "balance": 1e999, "limit": 12345678901234567.89}'
)
FOLDER = "accounts/dt=2026-01-22"
EDGE_CASE_FILE_NAMES = ("_a.jsonl", ".a.jsonl", "a_10:30.jsonl", "~~a%3A.jsonl")
INGEST_INPUTS = {
    "cdc_messages": messages(
        TRUNCATED_ARRAY, f'{{"payload": {{"after":\n{EXTREME_NUMBERS_IMAGE}}}}}'
    ),
    "landing_lines": [
        line
        for name in EDGE_CASE_FILE_NAMES
        for line in file(
            f"{FOLDER}/{name}", TRUNCATED_ARRAY, f'{{"after": {EXTREME_NUMBERS_IMAGE}}}'
        )
    ],
    "accounts_raw": log(
        event("c", jan(2), EXTREME_NUMBERS_IMAGE),
        event("u", jan(3), '{"x": 1, "x": 2}'),
    ),
}

BOUNDARY_AMOUNTS = (
    "999999999999.99499",
    "999999999999.995",
    "1e999",
    "1.00499999999999999999",
)
WRITE_REQUEST_INPUTS = {
    "write_requests": make_write_requests(
        *[
            ("insert", "accounts", f'{{"balance": {amount}}}')
            for amount in BOUNDARY_AMOUNTS
        ],
        *[
            ("insert", "accounts", f'{{"balance": "{amount}"}}')
            for amount in BOUNDARY_AMOUNTS
        ],
        (
            "insert",
            "accounts",
            {"currency": "€€€", "account_status": None, "account_type": ""},
        ),
        (
            "update",
            "accounts",
            {"currency": "USD ", "balance": True, "account_status": "active"},
        ),
        ("delete", "accounts", {"currency": "EURO", "account_status": "?"}),
        ("update", "transactions", {"status": [1, 2], "transaction_type": "PAYMENT"}),
    )
}

NEW_YEAR = "2026-01-01 00:00:00"
OLD_YEAR = "2025-12-31 23:59:59"
STAR_SCHEMA_INPUTS = {
    "customers_raw": log(
        event(
            "r", jan(1), customer(1, first_name="Ada", last_name="Byrne", country="IE")
        ),
        event("r", jan(1), customer(2, first_name="Bo", country="SE")),
        event("r", jan(1), customer(3)),
    ),
    "accounts_raw": log(
        event(
            "r",
            jan(1),
            account(1, 10.005, customer_id=1, currency="USD", account_type="CREDIT"),
        ),
        event(
            "r",
            jan(1),
            account(2, 7, customer_id=2, currency="usd", account_status="ACTIVE"),
        ),
    ),
    "transactions_raw": log(
        event(
            "c", jan(2), payment(1, 1, -4, merchant=" CAFÉ ", transaction_ts=NEW_YEAR)
        ),
        event("c", jan(2), payment(2, 1, -1, merchant="café", transaction_ts=NEW_YEAR)),
        event("c", jan(2), payment(3, 1, -5, merchant="Bar", transaction_ts=NEW_YEAR)),
        event(
            "c", jan(2), payment(4, 1, -0.004, merchant="Nil", transaction_ts=NEW_YEAR)
        ),
        event(
            "c",
            jan(2),
            payment(5, 1, -9, "FAILED", merchant="Bar", transaction_ts=NEW_YEAR),
        ),
        event("c", jan(2), payment(6, 2, 3, merchant="Bar", transaction_ts=OLD_YEAR)),
        event("c", jan(2), payment(7, 9, 8, "PENDING")),
    ),
}

ACCOUNT_HISTORY_INPUTS = {
    "accounts_raw": log(
        event("r", jan(1), account(1, 5)),
        event("u", jan(8), account(1, -2), account(1, 5)),
        event("u", jan(8, 1), account(1, None), account(1, -2)),
        event("u", jan(11), account(1, -7), account(1, -3), arrived=jan(12)),
        event("u", jan(15), account(1, 0), account(1, -7)),
        event("c", jan(2), account(2, -1)),
        event("d", jan(9), before=account(2, -1)),
        event("u", jan(14), account(2, -1), account(2, -1), arrived=jan(16)),
        event("u", jan(12), account(3, 4), account(3, 4)),
        event("c", jan(13), account(3, 4)),
    ),
    "transactions_raw": log(
        event("c", jan(8, 5000), payment(1, 1, -7)),
        event("c", jan(15, -5001), payment(2, 1, 7)),
        event("c", jan(11), payment(3, 1, -4, "PENDING")),
        event("u", jan(11), payment(3, 1, -4, "FAILED")),
        event("u", jan(12), payment(3, 1, -4)),
        event("c", jan(10), payment(4, 3, 1)),
        event("u", jan(11), payment(4, 3, 2, "PENDING")),
        event("c", jan(2), payment(5, 8, 1, "PENDING")),
        event("d", jan(2, 250), before=payment(5)),
    ),
}

REFRESH_SCHEDULE_INPUTS = {
    "job_runs": make_refresh_runs(jan(3), jan(5), jan(22, 1999)),
    "transactions_raw": log(
        event("c", jan(2), payment(1)),
        event("c", jan(1), payment(2), arrived=jan(2)),
        event("c", jan(2), payment(1), arrived=jan(4)),
        event("u", jan(2, -1), payment(2), arrived=jan(4)),
        event("c", jan(1), payment(3), arrived=jan(3)),
        event("c", jan(2, 1), payment(4), arrived=jan(4), msg_offset=9),
        event("d", None, arrived=jan(5), msg_offset=2, msg_partition=1),
    ),
    "landing_lines": [
        *file(f"{FOLDER}/a.jsonl", "{}", "[]", "{}"),
        *file(f"{FOLDER}/b.jsonl", "{}", "[]", "{}", landed=jan(22, 1999)),
        *file("other/dt=2026-01-22/c.jsonl", "{}", "{}", "[]"),
    ],
}

ORIGINAL_CONTACT = {"email": "a@example.test", "city": "Cork"}
UPDATED_CONTACT = {"email": "A@example.test", "phone": None}
CUSTOMER_HISTORY_INPUTS = {
    "customers_raw": log(
        event("c", jan(2), customer(1, created_at=5, **ORIGINAL_CONTACT)),
        event(
            "u",
            jan(9),
            customer(1, date_of_birth=9, **UPDATED_CONTACT),
            customer(1, **ORIGINAL_CONTACT),
        ),
        event("d", jan(16), before=customer(1, **UPDATED_CONTACT)),
        event("d", jan(3), before=customer(2, city="Oslo")),
        event("c", jan(4), customer(2, city="Bodø")),
    )
}

SOURCE_DRIFT_INPUTS = {
    "src_accounts": [account(n, D("1.00")) for n in (1, 2, 3, 5, 6)],
    "accounts_raw": log(
        event("c", jan(2), account(1, 1.004)),
        event("c", jan(29), account(2, 1.006, currency="USD")),
        event("c", jan(2), account(4, 1)),
        event("c", jan(2), account(5, 1)),
        event("d", jan(3), before=account(5, 1)),
        event("c", jan(30), account(6, 2)),
    ),
}

BANK_SOURCE_INPUTS = {
    "src_customers": [customer(n, email=f"{n}@example.test") for n in (1, 2, 3)],
    "src_accounts": [
        account(n, D(100), customer_id=n, updated_at=jan(1)) for n in (1, 2, 3)
    ],
    "src_transactions": [payment(7, 1, D(1)), payment(40, 2, D(2))],
    "write_requests": make_write_requests(
        ("delete", "customers", customer(1)),
        ("delete", "accounts", {"account_id": "1", "currency": "EURO"}),
        ("update", "transactions", {"transaction_id": 7, "account_id": 3}),
        ("delete", "accounts", {"account_id": 3}),
        ("delete", "customers", customer(3)),
        ("update", "customers", customer(2, email="new@example.test", city="Cork")),
        ("update", "customers", customer(3, email="new@example.test")),
        ("update", "customers", customer(3, email="2@example.test")),
        ("update", "customers", customer(2, email="2@example.test", phone="1")),
        ("update", "customers", customer(2, email="new@example.test", phone=None)),
        ("update", "accounts", {"account_id": 2, "customer_id": 9}),
        ("update", "accounts", {"account_id": 2, "currency": None}),
        (
            "update",
            "accounts",
            {"account_id": 2, "currency": "EURO", "account_type": "?"},
        ),
        ("update", "accounts", {"account_id": 2, "account_type": "?", "balance": None}),
        ("update", "accounts", {"account_id": 9, "currency": "EURO"}),
        ("delete", "accounts", "{"),
        ("delete", "accounts", {"account_id": 1}),
        ("insert", "accounts", {"account_id": 4}),
    ),
    "postings": [
        dict(
            posting_id=n,
            account_id=account_id,
            transaction_type=txn_type,
            delta=delta,
            posted_at=posted_at,
        )
        for n, account_id, txn_type, delta, posted_at in [
            (5, 1, "DEPOSIT", D("0.10"), datetime(2026, 1, 29, 7)),
            (2, 2, "PAYMENT", D(-150), datetime(2026, 1, 29, 8)),
            (2, 2, "PAYMENT", D(-150), datetime(2026, 1, 29, 8)),
            (1, 1, "DEPOSIT", D("0.20"), datetime(2026, 1, 29, 8)),
            (3, 1, "payment", D(5), datetime(2026, 1, 29, 9)),
            (4, 1, "PAYMENT", None, datetime(2026, 1, 29, 9)),
            (6, 9, "PAYMENT", D(5), datetime(2026, 1, 29, 9)),
            (7, 1, "TRANSFER", D(0), datetime(2026, 1, 29, 16)),
        ]
    ],
}

REFORMATTED_CDC_PAYLOAD = '{"op":"c","ts_ms":0,"after":{"balance":1e2,"account_id":1}}'
REPAIR_INPUTS = {
    "accounts_raw": log(
        event("c", datetime(1970, 1, 1), account(1, 100), arrived=jan(1))
    ),
    "cdc_messages": messages("{", "[]", "", "7", "{}"),
    "landing_lines": file(f"{FOLDER}/a.jsonl", '{"op": "u"}', "", "cut", "cut", "cut"),
    "reject_repairs": [
        dict(
            repair_id=n,
            origin=origin,
            msg_partition=partition,
            item_no=item_no,
            new_text=new_text,
        )
        for n, (origin, partition, item_no, new_text) in enumerate(
            [
                (ACCOUNTS.topic, 0, 0, '{"op": "d"}'),
                (ACCOUNTS.topic, 0, 0, REFORMATTED_CDC_PAYLOAD),
                (
                    f"{FOLDER}/a.jsonl",
                    None,
                    4,
                    '{"op": "c", "after": {"account_id": 2}}',
                ),
                (
                    ACCOUNTS.topic,
                    0,
                    1,
                    '{"payload": {"after": {"account_id":2}, "op": "c"}}',
                ),
                (f"{FOLDER}/a.jsonl", None, 3, None),
                (ACCOUNTS.topic, 0, 2, "{}"),
                (ACCOUNTS.topic, 1, 3, "{}"),
            ]
        )
    ],
}

INCREMENTAL_LOAD_INPUTS = {
    "customers_raw": log(
        event("c", jan(2), customer(1)), event("u", jan(16), customer(1))
    ),
    "accounts_raw": log(
        event("c", jan(2), account(1, customer_id=1)),
        event("c", jan(17), account(2, customer_id=1)),
    ),
    "transactions_raw": log(
        event("c", jan(3), payment(1, 1)),
        event("u", jan(16), payment(1, 1)),
        event("c", jan(18), payment(2, 2)),
    ),
}

EXAMPLES = [
    Example("message_rejects", INGEST_INPUTS, [(0, "bad_json")], "msg_offset reason"),
    Example(
        "landing_job",
        INGEST_INPUTS,
        [(1, EXTREME_NUMBERS_IMAGE)],
        "msg_offset after_json",
    ),
    Example(
        "load_report",
        INGEST_INPUTS,
        [
            (f"{FOLDER}/{name}", 1, TRUNCATED_ARRAY, "PARTIALLY_LOADED")
            for name in EDGE_CASE_FILE_NAMES
        ],
        "file_path rows_loaded first_error status",
    ),
    Example(
        "bronze_load_job",
        INGEST_INPUTS,
        [(f"{FOLDER}/{name}", EXTREME_NUMBERS_IMAGE) for name in EDGE_CASE_FILE_NAMES],
        "file_path after_json",
    ),
    Example(
        "cast_failures", INGEST_INPUTS, [("accounts", "balance", "1e999", 1, jan(2))]
    ),
    Example(
        "schema_drift",
        INGEST_INPUTS,
        [
            ("account_id", 1, True),
            ("balance", 1, True),
            ("limit", 1, False),
            ("x", 1, False),
        ],
        "field_name occurrences declared",
    ),
    Example(
        "check_type_bounds",
        WRITE_REQUEST_INPUTS,
        [
            *[
                (request_id, "balance", "out_of_range", None)
                for request_id in (1, 2, 5, 6)
            ],
            (9, "balance", "not_numeric", None),
            (9, "currency", "too_long", 4),
        ],
        "request_id column_name reason actual_length",
    ),
    Example(
        "apply_defaults",
        WRITE_REQUEST_INPUTS,
        [
            *[(n, "ACTIVE", D("999999999999.99"), "USD", jan(29)) for n in (0, 4)],
            *[(n, "ACTIVE", None, "USD", jan(29)) for n in (1, 2, 5, 6)],
            *[(n, "ACTIVE", D("1.00"), "USD", jan(29)) for n in (3, 7)],
            (8, None, D(0), "€€€", jan(29)),
        ],
        "request_id account_status balance currency opened_at",
    ),
    Example(
        "check_accepted_values",
        WRITE_REQUEST_INPUTS,
        [
            (8, "account_type", ""),
            (9, "account_status", "active"),
            (11, "status", "[1,2]"),
        ],
        "request_id column_name bad_value",
    ),
    Example(
        "check_not_null",
        {
            "accounts_raw": log(
                event("c", jan(1), account(1, None)),
                event("r", jan(1), {"Balance": 1}),
                event("u", jan(1), "[]"),
                event("u", jan(1), account(1, "")),
                event("d", jan(1)),
            )
        },
        [(0, "explicit_null"), (1, "missing"), (2, "no_image")],
        "msg_offset reason",
        "column_name = 'balance'",
    ),
    Example(
        "transaction_rollup",
        STAR_SCHEMA_INPUTS,
        [
            (1, "USD", None, None, None, 5, 1, 1, 0, -10),
            (1, "usd", None, None, None, 1, 0, 1, 3, 0),
            (1, None, None, None, None, 1, 0, 0, 0, 0),
            (4, "USD", date(2026, 1, 1), "IE", "CREDIT", 5, 1, 1, 0, -10),
            (4, "usd", date(2025, 12, 1), "SE", None, 1, 0, 1, 3, 0),
            (4, None, None, None, None, 1, 0, 0, 0, 0),
        ],
        where="depth in (1, 4)",
    ),
    Example(
        "customer_summary",
        STAR_SCHEMA_INPUTS,
        [
            (1, "Ada Byrne", 1, 0, D("10.01"), 5, 0, -10, jan(1), False),
            (2, None, 1, 1, 0, 1, 0, 0, jan(1, -1000), True),
            (3, None, 0, 0, 0, 0, 0, 0, None, True),
        ],
    ),
    Example(
        "top_merchants",
        STAR_SCHEMA_INPUTS,
        [
            ("IE", date(2026, 1, 1), 1, "bar", 5, 1, 1),
            ("IE", date(2026, 1, 1), 2, "café", 5, 2, 1),
        ],
    ),
    Example(
        "account_running_activity",
        {
            "transactions_raw": log(
                event(
                    "c", jan(3), payment(2, 1, -3, transaction_ts="2026-01-01 00:00:00")
                ),
                event(
                    "c", jan(3), payment(1, 1, 5, transaction_ts="2026-01-01 00:00:00")
                ),
                event(
                    "c",
                    jan(3),
                    payment(3, 1, 1, transaction_ts="2026-01-01 23:59:59.999999"),
                ),
                event(
                    "c", jan(3), payment(4, 1, 2, transaction_ts="2026-01-02 00:00:00")
                ),
            )
        },
        [(1, 1, 5, 2, 8), (2, 2, 2, 2, 8), (3, 3, 3, 3, 9), (4, 4, 5, 2, 3)],
        "transaction_id line_no running_net count_24h volume_24h",
    ),
    Example("balance_reconciliation", ACCOUNT_HISTORY_INPUTS, [(1, 3, -4, 2, 3)]),
    Example(
        "change_chain_breaks",
        ACCOUNT_HISTORY_INPUTS,
        [
            (1, 4, "u", jan(11), "mismatch", None, -3),
            (2, 3, "u", jan(14), "after_delete", None, -1),
            (3, 1, "u", jan(12), "no_start", None, 4),
            (3, 2, "c", jan(13), "second_insert", 4, None),
        ],
    ),
    Example(
        "accounts_snapshot_hard_deletes",
        ACCOUNT_HISTORY_INPUTS,
        [
            (1, 1, 5, jan(1), jan(11), "change"),
            (1, 2, -7, jan(11), jan(15), "change"),
            (1, 3, 0, jan(15), None, None),
            (2, 1, -1, jan(2), jan(15), "delete"),
            (2, 2, -1, jan(15), None, None),
            (3, 1, 4, jan(13), None, None),
        ],
        "account_id version_no balance valid_from valid_to closed_by",
    ),
    Example(
        "accounts_as_of",
        ACCOUNT_HISTORY_INPUTS,
        [(1, True, -7, True, None, True)],
        "account_id existed balance was_known known_balance restated",
    ),
    Example(
        "net_changes",
        ACCOUNT_HISTORY_INPUTS,
        [(1, "u", 5, -7, 3), (3, "c", None, 4, 2)],
        "account_id net_op old_balance new_balance event_count",
    ),
    Example(
        "daily_account_balances",
        ACCOUNT_HISTORY_INPUTS,
        [
            (1, 7, 5, 5, 5, 0),
            (1, 8, None, -2, 5, 2),
            (1, 9, None, None, None, 0),
            (2, 7, -1, -1, -1, 0),
            (2, 8, -1, -1, -1, 0),
        ],
        "account_id day(balance_date) closing_balance low_balance high_balance event_count",
        "day(balance_date) between 7 and 9",
    ),
    Example(
        "overdraft_episodes",
        ACCOUNT_HISTORY_INPUTS,
        [
            (1, 1, jan(8), jan(15), 2, -7, "recovered"),
            (2, 1, jan(2), jan(9), 1, -1, "deleted"),
            (2, 2, jan(14), None, 1, -1, "open"),
        ],
    ),
    Example(
        "pending_settlement",
        ACCOUNT_HISTORY_INPUTS,
        [(3, -4, "FAILED", 0), (4, 2, "OPEN", None), (5, 1, "DELETED", 250)],
        "transaction_id amount outcome wait_ms",
    ),
    Example(
        "late_parents",
        ACCOUNT_HISTORY_INPUTS,
        [
            ("accounts", 3, jan(10), jan(12), 172_800_000),
            ("accounts", 8, jan(2), None, None),
        ],
    ),
    Example(
        "deleted_rows_in_marts",
        ACCOUNT_HISTORY_INPUTS,
        [("transactions", 5, jan(2), jan(2, 250))],
    ),
    Example(
        "offset_gaps",
        REFRESH_SCHEDULE_INPUTS,
        [("transactions", 0, 5, 8, 4, jan(4)), ("transactions", 1, 0, 1, 2, jan(5))],
    ),
    Example(
        "high_water_losses",
        REFRESH_SCHEDULE_INPUTS,
        [(1, 1, 1, "harmless"), (2, 1, 1, "stale"), (3, 1, 0, "missing")],
        "transaction_id skipped_events merged_events effect",
    ),
    Example(
        "lookback_coverage",
        REFRESH_SCHEDULE_INPUTS,
        [(0, 3, 1, 2), (1, 3, 2, 1), (6, 3, 2, 1), (24, 3, 3, 0)],
        where="lookback_hours <= 24",
    ),
    Example(
        "source_freshness",
        REFRESH_SCHEDULE_INPUTS,
        [
            (jan(3), "transactions", 2, 2, jan(2), 86_400_000),
            (jan(5), "transactions", 6, 4, jan(2, 1), 259_199_999),
            *[(start, "accounts", 0, 0, None, None) for start in (jan(3), jan(5))],
        ],
        where="day(started_at) < 9 and table_name != 'customers'",
    ),
    Example(
        "stranded_files",
        REFRESH_SCHEDULE_INPUTS,
        [
            (f"{FOLDER}/a.jsonl", 2, 2, 1, False),
            (f"{FOLDER}/b.jsonl", 2, None, None, True),
        ],
        "file_path records run_id wait_seconds stranded",
    ),
    Example(
        "repeated_uploads",
        REFRESH_SCHEDULE_INPUTS,
        [(f"{FOLDER}/b.jsonl", jan(22, 1999), 3, f"{FOLDER}/a.jsonl", jan(22))],
    ),
    Example(
        "column_change_audit",
        CUSTOMER_HISTORY_INPUTS,
        [
            (1, 2, jan(9), "email", "a@example.test", "A@example.test"),
            (1, 2, jan(9), "date_of_birth", None, "9"),
            (1, 2, jan(9), "city", "Cork", None),
        ],
    ),
    Example(
        "customer_erasure",
        CUSTOMER_HISTORY_INPUTS,
        [(0, True, 2), (1, True, 2), (2, True, 1), (3, False, 2), (4, False, 2)],
        "msg_offset erased filled_members",
    ),
    Example(
        "history_erasure_job",
        CUSTOMER_HISTORY_INPUTS,
        [
            ("dim_customers", 1, None, jan(9), True, None, None),
            ("dim_customers", 2, None, jan(4), False, None, "Bodø"),
            ("customers_snapshot", 1, None, jan(2), True, None, None),
            ("customers_snapshot", 1, None, jan(9), True, None, None),
            ("customers_snapshot", 2, None, jan(4), False, None, "Bodø"),
            ("stream_customer_history", 1, 1, jan(2), True, None, None),
            ("stream_customer_history", 1, 2, jan(9), True, None, None),
            ("stream_customer_history", 2, 2, jan(4), False, None, "Bodø"),
            ("clean_change_log", 1, 1, jan(2), True, None, None),
            ("clean_change_log", 1, 2, jan(9), True, None, None),
            ("clean_change_log", 1, 3, jan(16), True, None, None),
            ("clean_change_log", 2, 1, jan(3), False, None, "Oslo"),
            ("clean_change_log", 2, 2, jan(4), False, None, "Bodø"),
        ],
        "relation_name customer_id seq version_at erased email city",
    ),
    Example(
        "source_reconciliation",
        SOURCE_DRIFT_INPUTS,
        [
            (2, "different", "balance,currency"),
            (3, "only_in_source", None),
            (4, "only_in_mart", None),
            (6, "different", "balance"),
        ],
        "row_id finding differing_columns",
    ),
    Example(
        "resnapshot_job",
        SOURCE_DRIFT_INPUTS,
        [
            (2, "different", "r", None, True),
            (3, "missing", "r", None, True),
            (4, "vanished", "d", text(account(4, 1)), True),
            (5, "missing", "r", None, True),
            (6, "different", "r", None, False),
        ],
        "row_id reason op before_json healed",
    ),
    Example(
        "constrained_update_delete",
        BANK_SOURCE_INPUTS,
        list(
            enumerate(
                """accepted accepted accepted has_children has_children accepted duplicate_email
                duplicate_email accepted accepted missing_parent not_null type_bounds
                accepted_values unknown_key malformed accepted""".split()
            )
        ),
        "request_id verdict",
    ),
    Example(
        "posting_job",
        BANK_SOURCE_INPUTS,
        [
            (7, None, 1, D("100.30"), 16),
            (40, None, 2, -50, 8),
            (41, 5, D("0.10"), D("100.30"), 16),
            (42, 1, D("0.20"), D("100.30"), 16),
            (43, 2, -150, -50, 8),
            (44, 7, 0, D("100.30"), 16),
        ],
        "transaction_id posting_id amount balance hour(updated_at)",
    ),
    Example(
        "replay_rejects",
        REPAIR_INPUTS,
        [
            (0, 0, 1, "repeat", "c", 1, 0, 1),
            (0, 1, 3, "repeat", "c", 2, None, 1),
            (0, 3, None, "unrepaired", None, None, None, None),
            (None, 3, 4, "still_broken", None, None, None, None),
            (None, 4, 2, "loaded", "c", 2, None, 1),
            (None, 5, None, "unrepaired", None, None, None, None),
        ],
        "msg_partition item_no repair_id outcome op row_id source_ts_ms stored_copies",
    ),
    Example(
        "single_step_job",
        INCREMENTAL_LOAD_INPUTS,
        [(1, 0, 1, jan(3)), (2, 0, 1, jan(3)), (3, 1, 2, jan(18)), (4, 0, 2, jan(18))],
        "round_no failures model_rows newest_change",
        "model = 'fct_transactions' and check_name = 'relationships'",
    ),
    Example(
        "publish_catalog_job",
        INCREMENTAL_LOAD_INPUTS,
        [
            (1, "silver.stg_transactions", 1, 1, jan(3), 8),
            (2, "silver.stg_transactions", 3, 2, jan(18), 8),
            (1, "gold.fct_transactions", 1, 1, jan(3), 9),
            (2, "gold.fct_transactions", 2, 2, jan(18), 9),
            (1, "gold.customers_snapshot", 1, 1, jan(2), len(CUSTOMERS.attributes) + 6),
            (
                2,
                "gold.customers_snapshot",
                2,
                1,
                jan(16),
                len(CUSTOMERS.attributes) + 6,
            ),
        ],
        "run_no relation_name row_count distinct_keys newest_change size(split(column_names,','))",
        "relation_name rlike 'transactions|customers_snapshot'",
    ),
]
