"""Column expressions for JSON, numbers and timestamps.

Each function takes a column name or SQL expression string and returns a ``Column`` composed of
built-in functions. All are independent of the session time zone and ANSI mode, and return null
instead of raising on unparseable input.
"""
