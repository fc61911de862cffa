"""Profile raw CDC row images for missing columns, unparseable values and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ledgerwake.functions.json_text import (
    extract_member_text,
    parse_members,
    parse_object,
)
from ledgerwake.functions.wire import to_staging_value
from ledgerwake.plans.events import IS_STAGED, union_raw_tables
from ledgerwake.schema import Kind, RawLogs, SourceTable


def find_missing_required(raw: DataFrame, table: SourceTable) -> DataFrame:
    """Return a row with a ``reason`` per null or missing required column in each after image."""
    null_checks = ", ".join(
        f"""if(given['{field.name}'] is null, '{field.name}', null)"""
        for field in table.fields
        if field.required
    )
    return (
        raw.filter("op in ('r', 'c', 'u')")
        .withColumn("given", parse_members("after_json"))
        .withColumn(
            "column_name", expr(f"explode(array_compact(array({null_checks})))")
        )
        .selectExpr(
            f"'{table.name}' as table_name",
            "msg_partition",
            "msg_offset",
            "column_name",
            """case when given is null then 'no_image'
                    when map_contains_key(given, column_name) then 'explicit_null'
                    else 'missing' end as reason""",
        )
    )


def unreadable_rows(raw: DataFrame, table: SourceTable) -> DataFrame:
    """Return raw rows with unparseable values (null in staging), listed in ``failures``."""
    fields = [
        field for field in table.fields if field.staged and field.kind is not Kind.TEXT
    ]
    failure_conditions = {
        field.name: col("after")[field.name].isNotNull()
        & to_staging_value(field, "after").isNull()
        for field in fields
    }

    def build_failure_struct(name: str) -> Column:
        bad_value = extract_member_text("after_json", "after", name).alias("bad_value")
        return when(
            failure_conditions[name], struct(lit(name).alias("field_name"), bad_value)
        )

    return (
        raw.filter(IS_STAGED)
        .withColumn(
            "after", parse_object("after_json", [field.name for field in fields])
        )
        .filter(array_contains(array(*failure_conditions.values()), True))
        .select(
            lit(table.name).alias("table_name"),
            *raw.columns,
            array_compact(array(*map(build_failure_struct, failure_conditions))).alias(
                "failures"
            ),
        )
    )


def summarize_unparseable_values(invalid_rows: DataFrame) -> DataFrame:
    """Return the count and first-seen time of each distinct bad value from ``unreadable_rows``."""
    return (
        invalid_rows.select("table_name", "ingested_at", inline("failures"))
        .groupBy("table_name", "field_name", "bad_value")
        .agg(count("*").alias("occurrences"), F.min("ingested_at").alias("first_seen"))
    )


def schema_drift(raw: RawLogs) -> DataFrame:
    """List each top-level field and JSON type in after images and whether the field is declared."""
    field_types = expr("""transform(map_entries(members), member -> struct(
               member.key as field_name,
               case left(schema_of_variant(member.value), 4)
                   when 'STRI' then 'string' when 'BOOL' then 'boolean' when 'VOID' then 'null'
                   when 'OBJE' then 'object' when 'ARRA' then 'array' else 'number'
               end as json_type))""")
    declared_columns = [
        f"{table.name}.{name}" for table in raw for name in table.columns
    ]
    return (
        union_raw_tables(raw)
        .withColumn("members", parse_members("after_json", "variant"))
        .select("table_name", "ingested_at", inline(array_distinct(field_types)))
        .groupBy("table_name", "field_name", "json_type")
        .agg(
            count("*").alias("occurrences"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn(
            "declared",
            concat_ws(".", "table_name", "field_name").isin(declared_columns),
        )
    )
