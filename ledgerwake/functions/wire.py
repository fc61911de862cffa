"""Conversions between source columns and the wire format of CDC row images.

Money is encoded as a JSON number, dates as epoch days and timestamps as epoch microseconds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, unix_date

from ledgerwake.functions.numbers import parse_money, to_double, to_integer
from ledgerwake.functions.times import (
    epoch_us,
    from_epoch_days,
    from_epoch_us,
    parse_timestamp,
)
from ledgerwake.schema import Field, Kind


def to_wire(field: Field) -> Column:
    """Encode a source column in the row image wire format."""
    match field.kind:
        case Kind.DATE:
            return unix_date(field.name)
        case Kind.TIME:
            return epoch_us(field.name)
        case _:
            return col(field.name)


def to_staging_value(field: Field, row_image: str) -> Column:
    """Decode a parsed row image field for staging: money as double, timestamp format inferred."""
    text = f"{row_image}['{field.name}']"
    match field.kind:
        case Kind.MONEY:
            return to_double(text)
        case Kind.TIME:
            return parse_timestamp(text)
        case _:
            return to_source_value(field, row_image)


def to_source_value(field: Field, row_image: str) -> Column:
    """Decode a parsed row image field to its source column type."""
    text = f"{row_image}['{field.name}']"
    match field.kind:
        case Kind.ID:
            return to_integer(text)
        case Kind.MONEY:
            return parse_money(text)
        case Kind.DATE:
            return from_epoch_days(f"try_cast({text} as bigint)")
        case Kind.TIME:
            return from_epoch_us(f"try_cast({text} as bigint)")
        case _:
            return expr(text)
