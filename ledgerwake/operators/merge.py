"""Merge operations: upsert and delete by key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledgerwake.operators.frames import union_all
from ledgerwake.operators.latest import latest_per_key

# Optional delete flag column. When true, the change deletes the target row with the same key.
DELETED = "_deleted"


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging changes into a target.

    Attributes:
        keys: The merge keys, as columns or SQL expressions, compared with null-safe equality.
        ranged_by: The SQL expression by which a stored target is range-partitioned.
        order: A sequence column. The highest value wins, so a stale change cannot overwrite a newer
            row. If unset, the change always wins. Deletes leave no tombstone, so a deleted row's
            sequence value is lost.
    """

    keys: list[str]
    ranged_by: str
    order: str | None = None

    def key_columns(self) -> dict[str, Column]:
        """Return the key expressions under internal aliases that avoid column name collisions."""
        return {f"_key_{i}": expr(key) for i, key in enumerate(self.keys)}


def merge_upsert(target: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Return ``target`` with ``changes`` applied.

    ``changes`` must have one row per key unless ``rule.order`` is set. The target is only filtered
    by the changed keys, so it is not shuffled as long as they are small enough to broadcast.
    """
    keys = rule.key_columns()
    changed_keys = changes.select(*[key.alias(name) for name, key in keys.items()])
    join_condition = expr(
        " and ".join(f"({key}) <=> {name}" for key, name in zip(rule.keys, keys))
    )
    if rule.order:
        matched = target.join(changed_keys, join_condition, "left_semi")
        # ``_new`` is the first column, so it breaks ties in favour of the incoming change.
        candidates = [
            matched.selectExpr("0 as _new", "*"),
            changes.selectExpr("1 as _new", "*"),
        ]
        changes = deduplicate_changes(union_all(candidates), rule, rule.order).drop(
            "_new"
        )
    return target.join(changed_keys, join_condition, "left_anti").unionByName(
        drop_deletes(changes)
    )


def deduplicate_changes(
    changes: DataFrame, rule: MergeRule, order_col: str
) -> DataFrame:
    """Keep the change with the highest ``order_col`` for each merge key."""
    keys = rule.key_columns()
    return latest_per_key(changes.withColumns(keys), list(keys), order_col).drop(*keys)


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Filter out deletes and drop the delete flag column, if present."""
    if DELETED not in changes.columns:
        return changes
    return changes.filter(f"{DELETED} is not true").drop(DELETED)
