"""Apply the source database's defaults and constraints to write requests in bulk."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    struct,
    transform_values,
    when,
)

from ledgerwake.functions.json_text import extract_member_text, parse_members
from ledgerwake.functions.numbers import is_decimal, parse_money
from ledgerwake.functions.wire import to_source_value
from ledgerwake.operators.frames import union_all
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.merge import DELETED
from ledgerwake.schema import NOW, Field, Kind, SourceTable


def find_value_violations(requests: DataFrame, table: SourceTable) -> DataFrame:
    """Return a row per inserted or updated column whose ``bad_value`` is not an allowed value."""
    return _find_violations(requests, table, _value_violation)


def find_bound_violations(requests: DataFrame, table: SourceTable) -> DataFrame:
    """Return a row per inserted or updated column with overlong text or an invalid money value."""
    return _find_violations(requests, table, _bound_violation)


def with_defaults(requests: DataFrame, table: SourceTable) -> DataFrame:
    """Parse the table's insert requests into typed source columns and apply defaults.

    Defaults apply only to omitted fields; an explicit null stays null. ``defaulted`` lists the
    defaulted columns, and ``given`` is null if the request is not a JSON object.
    """
    values, defaulted_names = {}, {}
    for field in table.fields:
        values[field.name] = to_source_value(field, "given")
        if field.default is not None:
            is_omitted = expr(f"not map_contains_key(given, '{field.name}')")
            values[field.name] = when(is_omitted, _default_value(field)).otherwise(
                values[field.name]
            )
            defaulted_names[field.name] = when(is_omitted, field.name)
    defaulted = concat_ws(
        ",", *[defaulted_names[name] for name in sorted(defaulted_names)]
    )
    return _parse_requests(requests, table, "insert").withColumns(
        {**values, "defaulted": defaulted}
    )


def validate_inserts(
    requests: DataFrame, table: SourceTable, existing: Mapping[SourceTable, DataFrame]
) -> DataFrame:
    """Run row-level checks on insert requests and return typed rows with a ``verdict``.

    ``verdict`` names the first failed check, or is null if all checks so far have passed.
    """
    missing_required_sql = " or ".join(
        f"{field.name} is null" for field in table.fields if field.required
    )
    verdict = when(col("given").isNull(), "malformed").otherwise(
        _first_violation(table, missing_required_sql)
    )
    validated = with_defaults(requests, table).withColumn("verdict", verdict)
    return _reject_orphans(validated.drop("given", "defaulted"), table, existing)


def validate_changes(
    requests: DataFrame, table: SourceTable, existing: Mapping[SourceTable, DataFrame]
) -> DataFrame:
    """Validate updates and deletes like ``validate_inserts``, checking only fields in ``given``."""
    typed_columns = {
        field.name: to_source_value(field, "given") for field in table.fields
    }
    parsed = _parse_requests(requests, table, "update", "delete").withColumns(
        typed_columns
    )
    existing_keys = existing[table].selectExpr(table.key, "true as _found")
    missing_required_sql = " or ".join(
        f"map_contains_key(given, '{field.name}') and {field.name} is null"
        for field in table.fields
        if field.required
    )
    verdict = (
        when(col("given").isNull(), "malformed")
        .when(col("_found").isNull(), "unknown_key")
        .when(col("verb") == "update", _first_violation(table, missing_required_sql))
    )
    validated = (
        lookup_join(parsed, existing_keys, [table.key])
        .withColumn("verdict", verdict)
        .drop("_found")
    )
    return _reject_orphans(validated, table, existing)


def reject_duplicate_inserts(
    validated: DataFrame, existing: DataFrame, column: str, verdict: str
) -> DataFrame:
    """Reject valid inserts that duplicate ``column`` of an existing row or earlier valid insert."""
    candidates = union_all(
        [
            validated.filter("verdict is null").select(column, "request_id"),
            existing.select(column),
        ]
    )
    value_owners = candidates.groupBy(column).agg(
        expr("if(count(request_id) = count(*), min(request_id), null) as _holder")
    )
    joined = lookup_join(validated, value_owners, [column])
    return _reject_if(joined, "not request_id <=> _holder", verdict).drop("_holder")


def reject_conflicting_updates(
    validated: DataFrame, existing: DataFrame, key: str, column: str, verdict: str
) -> DataFrame:
    """Reject valid updates to a ``column`` value that another row has or was assigned earlier."""
    is_candidate = f"verdict is null and verb = 'update' and {column} is not null"
    candidates = validated.filter(is_candidate).select(column, key, "request_id")
    by_value = union_all([candidates, existing.select(column)]).groupBy(column)
    owner_key = expr(
        f"if(count(request_id) = count(*), min_by({key}, request_id), null) as _holder"
    )
    with_current_value = lookup_join(
        validated, existing.selectExpr(key, f"{column} as _own"), [key]
    )
    joined = lookup_join(with_current_value, by_value.agg(owner_key), [column])
    is_conflict = f"not {column} <=> _own and not {key} <=> _holder"
    return _reject_if(joined, f"{is_candidate} and {is_conflict}", verdict).drop(
        "_own", "_holder"
    )


def reject_referenced_deletes(
    validated: DataFrame, key: str, references: DataFrame
) -> DataFrame:
    """Reject deletes of keys found in ``references``, a single-column DataFrame of foreign keys."""
    referenced_keys = (
        references.toDF(key).distinct().withColumn("_referenced", lit(True))
    )
    joined = lookup_join(validated, referenced_keys, [key])
    return _reject_if(joined, "verb = 'delete' and _referenced", "has_children").drop(
        "_referenced"
    )


def compute_net_changes(
    accepted: DataFrame, existing: DataFrame, table: SourceTable
) -> DataFrame:
    """Return one change per affected row: a delete, or the latest value of each column."""
    attributes = table.columns[1:]
    latest_updates = [
        expr(
            f"max_by(struct({name}), request_id) "
            f"filter (where verb = 'update' and map_contains_key(given, '{name}')) as _{name}"
        )
        for name in attributes
    ]
    is_deleted = expr("any(verb = 'delete')").alias(DELETED)
    changes = accepted.groupBy(table.key).agg(is_deleted, *latest_updates)
    values = [
        f"if(_{name} is null, {name}, _{name}.{name}) as {name}" for name in attributes
    ]
    return existing.join(changes, table.key).selectExpr(table.key, *values, DELETED)


def _first_violation(table: SourceTable, missing_required_sql: str) -> Column:
    """Return the name of the first column constraint that a request violates, or null."""

    def violates(rule: Callable[[Field], Column | None]) -> Column:
        return coalesce(lit(None), *_violation_structs(table, rule)).isNotNull()

    return (
        when(violates(_bound_violation), "type_bounds")
        .when(violates(_value_violation), "accepted_values")
        .when(expr(missing_required_sql), "not_null")
    )


def _reject_orphans(
    validated: DataFrame, table: SourceTable, existing: Mapping[SourceTable, DataFrame]
) -> DataFrame:
    for field in table.fields:
        if field.parent:
            parent_keys = existing[field.parent].selectExpr(
                f"{field.parent.key} as {field.name}", "true as _found"
            )
            is_orphan = (
                f"verb != 'delete' and {field.name} is not null and _found is null"
            )
            joined = lookup_join(validated, parent_keys, [field.name])
            validated = _reject_if(joined, is_orphan, "missing_parent").drop("_found")
    return validated


def _reject_if(validated: DataFrame, condition: str, verdict: str) -> DataFrame:
    return validated.withColumn(
        "verdict", coalesce("verdict", when(expr(condition), verdict))
    )


def _parse_requests(requests: DataFrame, table: SourceTable, *verbs: str) -> DataFrame:
    table_requests = requests.filter(col("table_name") == table.name).filter(
        col("verb").isin(*verbs)
    )

    def restore_precision(key: Column, value: Column) -> Column:
        money_fields = [
            field.name for field in table.fields if field.kind is Kind.MONEY
        ]
        raw_values = [
            when(key == name, extract_member_text("row_json", "given", name))
            for name in money_fields
        ]
        return coalesce(*raw_values, value)

    parsed = table_requests.withColumn("given", parse_members("row_json"))
    # Use another generator expression so that filters don't re-evaluate the digit extraction.
    exact_values = explode(array(transform_values("given", restore_precision)))
    return parsed.withColumn("given", exact_values)


def _default_value(field: Field) -> Column:
    if field.default == NOW:
        return col("requested_at")
    return lit(field.default).cast(field.kind.value)


def _find_violations(
    requests: DataFrame, table: SourceTable, rule: Callable[[Field], Column | None]
) -> DataFrame:
    violations = array_compact(array(*_violation_structs(table, rule)))
    parsed = _parse_requests(requests, table, "insert", "update")
    return parsed.select("request_id", "table_name", inline(violations))


def _violation_structs(
    table: SourceTable, rule: Callable[[Field], Column | None]
) -> list[Column]:
    """Return one struct column per applicable field, which is null unless the rule is violated."""
    return [violation for violation in map(rule, table.fields) if violation is not None]


def _value_violation(field: Field) -> Column | None:
    if not field.allowed:
        return None
    value = col("given")[field.name]
    violation = struct(lit(field.name).alias("column_name"), value.alias("bad_value"))
    return when(~value.isin(*field.allowed), violation)


def _bound_violation(field: Field) -> Column | None:
    value_sql = f"given['{field.name}']"

    def build_violation(reason: str, length_sql: str = "int(null)") -> Column:
        return expr(
            f"struct('{field.name}' as column_name, '{reason}' as reason, "
            f"{length_sql} as actual_length)"
        )

    if field.max_length:
        # Length limits apply only to strings. Check the JSON type just for the few overlong values.
        variant_sql = f"try_variant_get(try_parse_json(row_json), '$.{field.name}')"
        is_string = expr(f"(schema_of_variant({variant_sql}) = 'STRING') is not false")
        length_violation = when(
            is_string, build_violation("too_long", f"length({value_sql})")
        )
        return when(expr(f"length({value_sql}) > {field.max_length}"), length_violation)
    if field.kind is Kind.MONEY:
        is_out_of_range = is_decimal(value_sql) & parse_money(value_sql).isNull()
        return when(~is_decimal(value_sql), build_violation("not_numeric")).when(
            is_out_of_range, build_violation("out_of_range")
        )
    return None
