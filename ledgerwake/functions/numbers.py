"""Strict numeric parsing and exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY = "decimal(14,2)"
MONEY_TOTAL = "decimal(24,2)"

# Spark's casts also accept padding, "NaN", "1f" and hexadecimal, none of which is a valid amount.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def to_integer(text: str, integer_type: str = "bigint") -> Column:
    """Parse a string as an integer; null on invalid input or overflow."""
    return expr(
        f"if({text} rlike r'{_INTEGER_PATTERN}', try_cast({text} as {integer_type}), null)"
    )


def is_decimal(text: str) -> Column:
    """Check whether a string is a decimal number of any size, allowing scientific notation."""
    return expr(f"{text} rlike r'{_DECIMAL_PATTERN}'")


def to_double(text: str) -> Column:
    """Parse a string as a double; null if it is invalid or not finite."""
    value = f"try_cast({text} as double)"
    is_valid = (
        f"{text} rlike r'{_DECIMAL_PATTERN}' and abs({value}) < double('Infinity')"
    )
    return expr(f"if({is_valid}, {value}, null)")


def parse_money(text: str) -> Column:
    """Parse a string as ``MONEY``, rounding half up to cents; null on invalid input or overflow."""
    # The magnitude is checked first because an extreme exponent makes even try_cast raise.
    magnitude = f"abs(try_cast({text} as double))"
    return expr(f"""case when not {text} rlike r'{_DECIMAL_PATTERN}' then null
                 when {magnitude} < 1e-3 then cast(0 as {MONEY})
                 when {magnitude} < 1e13 then try_cast({text} as {MONEY}) end""")


def to_money(number: str) -> Column:
    """Cast a number to ``MONEY``, rounding half up to cents; null on overflow."""
    return expr(f"try_cast({number} as {MONEY})")


def sum_money(amount: str, condition: str = "true") -> Column:
    """Return the exact sum over rows matching ``condition``, or 0 if there are none."""
    return expr(
        f"cast(coalesce(sum({amount}) filter (where {condition}), 0) as {MONEY_TOTAL})"
    )
