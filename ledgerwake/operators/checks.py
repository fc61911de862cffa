"""Data quality checks for primary and foreign keys. A check passes when it finds no failures."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerwake.operators.frames import create_literal_df, union_all
from ledgerwake.operators.joins import lookup_join

# Each check's failure count for a value found in ``holders`` model rows and ``parents`` parent rows.
_FAILURE_EXPRESSIONS = {
    "unique": "if(value is not null and holders > 1, 1, 0)",
    "not_null": "if(value is null, holders, 0)",
    "relationships": "if(value is not null and parents = 0, holders, 0)",
}


@dataclass(frozen=True)
class KeyConstraint:
    """A primary key or, if ``parent`` is set, a foreign key to that model's same-named column."""

    model: str
    column: str
    parent: str | None = None

    @property
    def tests(self) -> tuple[str, ...]:
        return ("relationships",) if self.parent else ("unique", "not_null")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` of the column with its number of ``occurrences``."""
    value_counts = df.groupBy(col(column).alias("value")).agg(
        count("*").alias("occurrences")
    )
    return value_counts.filter("value is not null and occurrences > 1")


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key ``column`` has no matching parent row."""
    non_null_df = child_df.filter(col(column).isNotNull())
    return lookup_join(non_null_df, parent_df.select(column), [column], "left_anti")


def run_key_checks(
    models: Mapping[str, DataFrame], constraints: Sequence[KeyConstraint]
) -> DataFrame:
    """Validate the key constraints and return one row per check with its number of ``failures``.

    All checks share one scan of each model and one aggregation, so the key columns must have a
    common type.
    """
    value_counts = (
        _stack_key_values(models, constraints)
        .groupBy("key_no", "value")
        .agg(
            F.expr("count_if(not is_parent) as holders"),
            F.expr("count_if(is_parent) as parents"),
        )
    )
    failure_counts = value_counts.groupBy("key_no").agg(
        *[
            F.expr(f"sum({expr}) as {check}_failures")
            for check, expr in _FAILURE_EXPRESSIONS.items()
        ]
    )
    result_exprs = [
        f"""if(key_no = {key_no}, struct('{key.model}' as model, '{key.column}' as column_name,
               '{check}' as check_name, {check}_failures as failures), null)"""
        for key_no, key in enumerate(constraints)
        for check in key.tests
    ]
    results = failure_counts.selectExpr(
        f"inline(array_compact(array({', '.join(result_exprs)})))"
    )
    return results.withColumn("passed", col("failures") == 0)


def _stack_key_values(
    models: Mapping[str, DataFrame], constraints: Sequence[KeyConstraint]
) -> DataFrame:
    """Union all key and parent key values, plus a placeholder row per key to cover empty models."""
    model_exprs = defaultdict(list)
    for key_no, key in enumerate(constraints):
        template = (
            f"struct({key_no} as key_no, {key.column} as value, {{}} as is_parent)"
        )
        model_exprs[key.model].append(template.format("false"))
        if key.parent:
            model_exprs[key.parent].append(template.format("true"))
    value_dfs = [
        models[name].selectExpr(f"inline(array({', '.join(model_exprs[name])}))")
        for name in model_exprs
    ]
    placeholders = [{"key_no": key_no} for key_no in range(len(constraints))]
    return union_all(
        [
            *value_dfs,
            create_literal_df(value_dfs[0].sparkSession, placeholders, "key_no int"),
        ]
    )
