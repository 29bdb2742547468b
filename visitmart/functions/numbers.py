"""Cast numbers and numeric strings to their declared types.

The ``cast_`` functions are strict regardless of ANSI mode: a value that is non-numeric or
overflows its type fails the job. The ``try_`` functions return null instead.
Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, typeof, when

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_ONE_PATTERN = r"\A *\+?0*1(\.0+)? *\z"


def _round_to_type(value: Column, sql_type: str) -> Column:
    # Round via decimal, since a direct cast to an integer would truncate.
    if sql_type == "bigint":
        value = value.try_cast("decimal(19,0)")
    return value.try_cast(sql_type)


def cast_number(value: Column, sql_type: str) -> Column:
    """Cast to ``bigint``, ``double`` or a decimal type, rounding to the nearest value."""
    message = concat(lit(f"Not a number that fits {sql_type}: "), value.cast("string"))
    return when(
        value.isNotNull(),
        coalesce(_round_to_type(value, sql_type), raise_error(message)),
    )


def cast_int(value: Column) -> Column:
    """Cast to ``bigint``, rounding to the nearest integer."""
    return cast_number(value, "bigint")


def cast_decimal(value: Column, precision: int, scale: int) -> Column:
    """Cast to a decimal, rounding to ``scale`` decimal places."""
    return cast_number(value, f"decimal({precision},{scale})")


def cast_text(code: Column) -> Column:
    """Cast a code to a string, formatting integral floats as plain digits rather than 2.0E7."""
    long_value = code.try_cast("long")
    is_integral_float = typeof(code).isin("float", "double") & (
        long_value == code.try_cast("double")
    )
    return when(is_integral_float, long_value.cast("string")).otherwise(
        code.cast("string")
    )


def flag_to_boolean(flag: Column) -> Column:
    """Return true for 1, and false for any other number or null."""
    return cast_number(flag, "double").eqNullSafe(1)


def try_number(text: Column, sql_type: str) -> Column:
    """Parse plain decimal notation as ``bigint``, a decimal type or a ``boolean`` flag.

    Exponents, separators, empty strings and out-of-range values return null. A null flag is false.
    """
    if sql_type == "boolean":
        return when(text.isNull(), False).when(
            text.rlike(_NUMBER_PATTERN), text.rlike(_ONE_PATTERN)
        )
    return when(text.rlike(_NUMBER_PATTERN), _round_to_type(text, sql_type))
