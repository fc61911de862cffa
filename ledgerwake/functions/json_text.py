"""Strict JSON parsing and serialization."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_END_MARKER = "end-5f3a9c17"

# These patterns assume valid JSON. Java regexes do not support recursion, so nesting is unrolled
# to a fixed depth well beyond that of any record.
_MAX_NESTING_DEPTH = 24
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NESTED_PATTERN = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{JSON_STRING_PATTERN}|{inner})*+[\]}}]',
    range(_MAX_NESTING_DEPTH),
    "(?!)",
)
_VALUE_PATTERN = rf'{JSON_STRING_PATTERN}|{_NESTED_PATTERN}|[^"\[{{}},\s]++'


def _parse_once(text: str, schema: str, marker_key: str) -> Column:
    # Spark's parser ignores everything after the first value. Wrapping the input in an array with
    # an end marker detects trailing garbage, concatenated records and the tail of a split array.
    wrapped = f"""concat('[', {text}, ',{{"{marker_key}":"{_END_MARKER}"}}]')"""
    items = f"from_json({wrapped}, 'array<{schema}>', {_STRICT_JSON_OPTIONS})"
    is_valid = f"size(v) = 2 and string(get(v, 1)['{marker_key}']) = '{_END_MARKER}'"
    # Use a single-row generator to parse only once. Catalyst would inline an ordinary expression
    # into every pushed-down filter and reparse the JSON for each.
    return expr(f"explode(transform(array({items}), v -> if({is_valid}, v[0], null)))")


def parse_object(text: str, names: Sequence[str]) -> Column:
    """Parse the named members into a struct of strings; null unless ``text`` is one JSON object.

    Strings are returned verbatim and other values as compact JSON, with fractional numbers limited
    to double precision; use ``extract_member_text`` for full precision. The result is a generator
    expression, so it must be selected as its own column before use.
    """
    schema = f"struct<{', '.join(f'`{name}`: string' for name in names)}>"
    return _parse_once(text, schema, names[0])


def parse_members(text: str, value_type: str = "string") -> Column:
    """Like ``parse_object``, but return a map of all members, distinguishing null from missing.

    With ``value_type="variant"`` the values keep their JSON types.
    """
    return _parse_once(text, f"map<string, {value_type}>", "end")


def is_json(text: str) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    items = f"""from_json(concat('[', {text}, ',"{_END_MARKER}"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return expr(f"slice({items}, 2, 2) <=> array('{_END_MARKER}')")


def extract_member_json(text: str, parsed: str, name: str) -> Column:
    """Extract a member's raw JSON from ``text``, where ``parsed`` is the result of parsing it.

    For duplicate keys, the last occurrence is used. Falls back to equivalent reserialized JSON if
    the key contains escape sequences or nesting exceeds ``_MAX_NESTING_DEPTH``.
    """
    member_pattern = rf'\s*+(?:"{name}"\s*+:\s*+({_VALUE_PATTERN})|{JSON_STRING_PATTERN}\s*+:\s*+(?:{_VALUE_PATTERN}))\s*+,?+'
    object_pattern = lit(rf"\A\s*+\{{(?:{member_pattern})*+\}}")
    raw_json = get(array_remove(regexp_extract_all(expr(text), object_pattern), ""), 0)
    reserialized_json = expr(
        f"to_json(try_variant_get(try_parse_json({text}), '$.{name}'))"
    )
    member = expr(f"{parsed}['{name}']")
    return when(member.isNotNull(), coalesce(raw_json, reserialized_json, member))


def extract_member_text(text: str, parsed: str, name: str) -> Column:
    """Return the parsed member, preserving numeric literals as they appear in ``text``."""
    raw_json = extract_member_json(text, parsed, name)
    compact_json = regexp_replace(raw_json, rf"({JSON_STRING_PATTERN})|\s++", "$1")
    return when(raw_json.startswith('"'), expr(f"{parsed}['{name}']")).otherwise(
        compact_json
    )


def canonical_json(text: str) -> Column:
    """Return a canonical string for a JSON value, independent of formatting and key order."""

    def normalize_token(token: Column) -> Column:
        digits = regexp_replace(regexp_replace(token, "[eE].*|[-.]", ""), "^0+|0+$", "")
        number = concat_ws("~", (token.try_cast("double") + 0.0).cast("string"), digits)
        return when(token.rlike("^[-0-9]"), number).otherwise(token)

    sorted_json = coalesce(to_json(try_parse_json(text)), col(text))
    tokens = regexp_extract_all(
        sorted_json, lit(rf"(?s){JSON_STRING_PATTERN}|[-0-9][-+.0-9eE]*+|."), 0
    )
    return array_join(transform(tokens, normalize_token), "")


def to_json_value(value: Column) -> Column:
    """Serialize a string or number to JSON; null input returns null."""
    return to_json(value.cast("variant"))


def to_json_row(*columns: Column | str) -> Column:
    """Serialize named columns to a JSON object, including null fields."""
    return to_json(
        struct(*columns), {"ignoreNullFields": "false", **MICROSECOND_TIMESTAMP_OPTIONS}
    )


def build_json_object(**members: Column) -> Column:
    """Build a JSON object from integers or already serialized JSON, including null fields."""
    parts = []
    for name, value in members.items():
        prefix = "," if parts else "{"
        parts += [
            lit(f'{prefix}"{name}":'),
            coalesce(value.cast("string"), lit("null")),
        ]
    return concat(*parts, lit("}"))
