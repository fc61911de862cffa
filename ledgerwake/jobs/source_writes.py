"""Apply bulk writes to the warehouse's copies of the source tables.

Each call processes one batch, identified by its content, and is idempotent: a rerun makes no
further changes and returns the same result, even after an interruption or other batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerwake.banking import ACCOUNTS, TABLES, TRANSACTIONS
from ledgerwake.jobs.batches import Changes, apply_once
from ledgerwake.operators.frames import compute_content_id, held, union_all
from ledgerwake.operators.merge import MergeRule, merge_upsert
from ledgerwake.operators.ranges import id_range_expr, collect_range_names
from ledgerwake.plans import postings as posting_plans
from ledgerwake.plans import writes
from ledgerwake.schema import SourceTable
from ledgerwake.session import materialize
from ledgerwake.sources.warehouse import Warehouse

VERDICTS = "write_verdicts"
QUARANTINE = "quarantined_writes"
BOOKED = "booked_postings"
REJECTED = "rejected_postings"


def validate_and_insert(warehouse: Warehouse, requests_df: DataFrame) -> DataFrame:
    """Insert the requested rows that satisfy all constraints and quarantine the rest.

    Parent tables are validated first, so a row may reference a parent inserted in the same batch.
    Returns each insert request's ``row_id`` and ``verdict``.
    """

    def compute_changes() -> Changes:
        existing = {table: warehouse.source_rows(table) for table in TABLES}
        changes, validated_by_table = {}, {}
        for table in TABLES:
            validated_df = materialize(
                writes.validate_inserts(requests_df, table, existing), "inserts"
            )
            for column, verdict in {
                table.key: "duplicate_key",
                **_unique_columns(table),
            }.items():
                validated_df = writes.reject_duplicate_inserts(
                    validated_df, existing[table], column, verdict
                )
                validated_by_table[table] = validated_df = materialize(
                    validated_df, "inserts"
                )
            changes[table.name] = validated_df.filter("verdict is null").to(
                existing[table].schema
            )
            existing[table] = existing[table].union(changes[table.name])
        return changes | _build_validation_tables(validated_by_table)

    return apply_once(
        warehouse, f"inserts-{compute_content_id(requests_df)}", compute_changes
    )[VERDICTS]


def validate_and_apply_changes(
    warehouse: Warehouse, requests_df: DataFrame
) -> DataFrame:
    """Apply the requested updates and deletes that satisfy all constraints; quarantine the rest.

    Child tables are processed first, so a parent may be deleted if the same batch deletes or
    reassigns all its children. Changes do not cascade. Returns each update or delete request's
    ``row_id`` and ``verdict``.
    """

    def compute_changes() -> Changes:
        existing = {table: warehouse.source_rows(table) for table in TABLES}
        changes = {}
        validated_by_table = {}
        references = {table: [] for table in TABLES}
        for table in reversed(TABLES):
            existing_df, key = existing[table], table.key
            validated_df = materialize(
                writes.validate_changes(requests_df, table, existing), "changes"
            )
            for column, verdict in _unique_columns(table).items():
                validated_df = writes.reject_conflicting_updates(
                    validated_df, existing_df, key, column, verdict
                )
            for foreign_keys_df in references[table]:
                validated_df = writes.reject_referenced_deletes(
                    validated_df, key, foreign_keys_df
                )
            validated_by_table[table] = validated_df = materialize(
                validated_df, "changes"
            )
            changes[table.name] = writes.compute_net_changes(
                validated_df.filter("verdict is null"), existing_df, table
            )
            merged_df = merge_upsert(
                existing_df, changes[table.name], MergeRule([key], id_range_expr(key))
            )
            for field in table.fields:
                if field.parent:
                    references[field.parent].append(merged_df.select(field.name))
        return changes | _build_validation_tables(validated_by_table)

    return apply_once(
        warehouse, f"changes-{compute_content_id(requests_df)}", compute_changes
    )[VERDICTS]


def post_balances(
    warehouse: Warehouse, postings_df: DataFrame, check_types: bool = True
) -> DataFrame:
    """Apply a batch of postings to the stored accounts and transactions; return those booked.

    Rejected postings are stored separately, and already booked postings are skipped. Reads only the
    ID ranges of the batch's accounts and postings, plus the highest transaction ID range.
    """

    def compute_changes() -> Changes:
        accounts_df = warehouse.source_rows(
            ACCOUNTS, collect_range_names(postings_df, id_range_expr("account_id"))
        )
        booked_table = warehouse.source(BOOKED)
        new_postings_df = postings_df
        if booked_table.exists():
            existing_df = booked_table.read(
                ranges=collect_range_names(postings_df, id_range_expr("posting_id"))
            )
            new_postings_df = postings_df.join(existing_df, "posting_id", "left_anti")
        validated_df = posting_plans.validate_postings(
            new_postings_df, accounts_df, check_types
        )
        with held(validated_df, eager=False):
            posted_df = materialize(
                posting_plans.build_posted_transactions(validated_df), "postings"
            )
        with_ids_df = posting_plans.with_transaction_ids(
            posted_df, _max_transaction_id(warehouse)
        )
        booked_df = materialize(with_ids_df, "postings")
        return {
            ACCOUNTS.name: posting_plans.apply_closing_balances(accounts_df, booked_df),
            TRANSACTIONS.name: booked_df.select(*TRANSACTIONS.columns),
            BOOKED: booked_df,
            REJECTED: validated_df.filter("reason is not null").select(
                *postings_df.columns, "reason"
            ),
        }

    return apply_once(
        warehouse, f"postings-{compute_content_id(postings_df)}", compute_changes
    )[BOOKED]


def _max_transaction_id(warehouse: Warehouse) -> int:
    last_range = sorted(warehouse.source(TRANSACTIONS.name).version().ranges, key=int)[
        -1:
    ]
    transactions_df = warehouse.source_rows(TRANSACTIONS, set(last_range))
    return transactions_df.selectExpr(f"coalesce(max({TRANSACTIONS.key}), 0)").first()[
        0
    ]


def _unique_columns(table: SourceTable) -> dict[str, str]:
    """Map each unique non-key column to the verdict for a duplicate value."""
    return {
        field.name: f"duplicate_{field.name}" for field in table.fields if field.unique
    }


def _build_validation_tables(
    validated_by_table: dict[SourceTable, DataFrame],
) -> dict[str, DataFrame]:
    id_columns = ["request_id", "table_name", "verb"]
    detail_columns = ["row_json", "requested_at"]
    requests_df = union_all(
        df.select(
            *id_columns, col(table.key).alias("row_id"), "verdict", *detail_columns
        )
        for table, df in validated_by_table.items()
    )
    return {
        VERDICTS: requests_df.fillna({"verdict": "accepted"}).drop(*detail_columns),
        QUARANTINE: requests_df.filter("verdict is not null"),
    }
