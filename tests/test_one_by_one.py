"""Compare bulk jobs with row-by-row reference implementations on the realistic sample export."""

import json
from collections import Counter
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

from ledgerwake.banking import CUSTOMERS, TABLE_NAMES, TABLES, TOPICS, TRANSACTION_TYPES
from ledgerwake.queries import upkeep, writes
from ledgerwake.schema import Field, Kind


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def json_object(text: str | bytes | None) -> dict | None:
    try:
        value = json.loads(text.decode() if isinstance(text, bytes) else text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def integer(value: object) -> int | None:
    return int(value) if str(value).removeprefix("-").isdigit() else None


def test_postings_match_sequential_reference(spark, sample_dir):
    accounts = {row["account_id"]: row for row in table(sample_dir, "src_accounts")}
    transactions = [
        (*row.values(), None) for row in table(sample_dir, "src_transactions")
    ]
    last_id = max(transactions)[0]
    postings = {
        (row["posted_at"], row["posting_id"]): row
        for row in table(sample_dir, "postings")
    }
    for _, row in sorted(postings.items()):
        posting_id, account_id, txn_type, delta, merchant, posted_at = row.values()
        if (
            delta is not None
            and account_id in accounts
            and txn_type in TRANSACTION_TYPES
        ):
            accounts[account_id]["balance"] += delta
            accounts[account_id]["updated_at"] = posted_at
            last_id += 1
            transaction = (
                last_id,
                account_id,
                txn_type,
                delta,
                merchant,
                "COMPLETED",
                posted_at,
            )
            transactions.append((*transaction, posting_id))

    assert Counter(writes.posting_job(spark, sample_dir).collect()) == Counter(
        (*row, accounts[row[1]]["balance"], accounts[row[1]]["updated_at"])
        for row in transactions
    )


def exceeds_bounds(field: Field, value: object) -> bool:
    if field.kind is not Kind.MONEY or value is None:
        return isinstance(value, str) and len(value) > (field.max_length or len(value))
    try:
        return not abs(Decimal(str(value))) < Decimal("999999999999.995")
    except InvalidOperation:
        return True


def test_updates_and_deletes_match_sequential_reference(spark, sample_dir):
    source = {
        t: {row[t.key]: row for row in table(sample_dir, f"src_{t.name}")}
        for t in TABLES
    }
    customer_id_by_email = {row["email"]: key for key, row in source[CUSTOMERS].items()}

    # The names of update() and delete() are matched against each request's operation.
    def update(target, key: int, image: dict) -> str:
        updates = {
            target.field(name): value
            for name, value in image.items()
            if name in target.columns
        }
        typed = {
            f: integer(v) if f.kind in (Kind.ID, Kind.TIME) else v
            for f, v in updates.items()
        }
        if any(exceeds_bounds(field, value) for field, value in updates.items()):
            return "type_bounds"
        if any(
            field.allowed and v not in (None, *field.allowed)
            for field, v in updates.items()
        ):
            return "accepted_values"
        if any(field.required and value is None for field, value in typed.items()):
            return "not_null"
        if any(
            field.parent and v not in source[field.parent] for field, v in typed.items()
        ):
            return "missing_parent"
        if (
            "email" in image
            and customer_id_by_email.setdefault(image["email"], key) != key
        ):
            return "duplicate_email"
        source[target][key].update(
            {field.name: value for field, value in typed.items()}
        )
        return "accepted"

    def delete(target, key: int, _: dict) -> str:
        children = [
            t for t in TABLES if any(field.parent == target for field in t.fields)
        ]
        child_rows = (row for child in children for row in source[child].values())
        if any(row[target.key] == key and "gone" not in row for row in child_rows):
            return "has_children"
        source[target][key]["gone"] = True
        return "accepted"

    requests = sorted(
        table(sample_dir, "write_requests"), key=lambda row: row["request_id"]
    )
    expected = []
    for handler in (update, delete):
        for target in reversed(TABLES):
            for request_id, name, operation, text, _ in map(dict.values, requests):
                if (name, operation) == (target.name, handler.__name__):
                    image = json_object(text)
                    key = integer((image or {}).get(target.key))
                    reject_reason = "malformed" if image is None else "unknown_key"
                    verdict = (
                        handler(target, key, image)
                        if key in source[target]
                        else reject_reason
                    )
                    expected.append((request_id, name, operation, key, verdict))

    assert sorted(
        writes.constrained_update_delete(spark, sample_dir).collect()
    ) == sorted(expected)


def test_repairs_match_sequential_reference(spark, sample_dir):
    def parse_record(origin: str, text: str | bytes | None) -> list | None:
        event = json_object(text)
        name = origin.partition("/")[0]
        ts_field = "source_ts_ms"
        if event is not None and origin in TOPICS:
            event = event.get("payload", event)
            name = origin.rpartition(".")[2]
            ts_field = "ts_ms"
        if not isinstance(event, dict):
            return None
        return [
            name,
            integer(event.get(ts_field)),
            *map(event.get, ("op", "after", "before")),
        ]

    payloads = {
        (row["topic"], row["msg_partition"], row["msg_offset"]): row["msg_value"]
        for row in table(sample_dir, "cdc_messages")
        if row["topic"] in TOPICS and row["msg_value"] not in (None, b"", b"null")
    } | {
        (row["file_path"], None, row["line_no"]): row["line_text"]
        for row in table(sample_dir, "landing_lines")
        if row["file_path"].partition("/")[0] in TABLE_NAMES
        and row["line_text"].strip()
    }
    records = {
        location: parse_record(location[0], text) for location, text in payloads.items()
    }
    stored = list(records.values()) + [
        [name, row["source_ts_ms"], row["op"], *map(json_object, images)]
        for name in TABLE_NAMES
        for row in table(sample_dir, f"{name}_raw")
        for images in [(row["after_json"], row["before_json"])]
    ]
    repairs = sorted(tuple(row.values()) for row in table(sample_dir, "reject_repairs"))
    latest = {repair[1:4]: repair for repair in repairs}
    expected = {
        loc: (None, "unrepaired", None) for loc, record in records.items() if not record
    }
    for repair_id, *location, text, _ in sorted(
        latest[loc] for loc in expected if loc in latest
    ):
        record = parse_record(location[0], text)
        outcome = (
            "still_broken" if not record else "repeat" if record in stored else "loaded"
        )
        stored += [record] * (outcome == "loaded")
        expected[tuple(location)] = (
            repair_id,
            outcome,
            record and stored.count(record),
        )

    result = upkeep.replay_rejects(spark, sample_dir).collect()
    assert {
        row[:3]: (row.repair_id, row.outcome, row.stored_copies) for row in result
    } == expected
    assert len(result) == len(expected) and len({row.outcome for row in result}) == 4
