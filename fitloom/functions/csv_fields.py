"""Strict parsing and validation of individual CSV lines.

Spark's CSV reader repairs malformed quoting and parses numbers leniently. Validation must detect
those lines, so it uses regular expressions instead. All quantifiers are possessive, so matching takes
linear time and constant stack space regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# CSV representations of null and boolean values.
_MISSING_FIELDS = ("", "NA", '""', '"NA"')
_BOOLEANS = ("TRUE", "FALSE")

# Column types from the narrowest to the widest.
TYPE_PROMOTION_ORDER = ("boolean", "int", "bigint", "double", "string")
BOOLEAN, INT, BIGINT, DOUBLE, STRING = range(len(TYPE_PROMOTION_ORDER))


def has_valid_quoting(line: Column) -> Column:
    """Check that each field either contains no quotes or is fully quoted with inner quotes doubled."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_fields(line: Column) -> Column:
    """Split a validly quoted line into fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted field, or null if it is empty or NA (quoted or not)."""
    return when(~field.isin(*_MISSING_FIELDS), unquote(field))


def narrowest_type_index(value: Column) -> Column:
    """Return the ``TYPE_PROMOTION_ORDER`` index of the narrowest type that fits the value. Null stays null."""
    number = value.try_cast("bigint")
    numeric_type = (
        when(number.between(-(2**31), 2**31 - 1), INT)
        .when(number.isNotNull(), BIGINT)
        .otherwise(DOUBLE)
    )
    return (
        when(value.isin(*_BOOLEANS), BOOLEAN)
        .when(value.rlike(_INTEGER), numeric_type)
        .when(value.rlike(_DECIMAL), DOUBLE)
        .when(value.isNotNull(), STRING)
    )


def common_type(narrowest: Column, widest: Column) -> Column:
    """Return the common type name for two type indices. Booleans mixed with numbers are promoted to string."""
    type_index = when((narrowest == BOOLEAN) & (widest > BOOLEAN), STRING).otherwise(
        coalesce(widest, lit(BOOLEAN))
    )
    return get(lit(list(TYPE_PROMOTION_ORDER)), type_index)


def fits(value: Column, type_name: str) -> Column:
    """Check that a value can be stored as the given ``TYPE_PROMOTION_ORDER`` type. Null is valid for every type."""
    type_index = TYPE_PROMOTION_ORDER.index(type_name)
    if type_index == STRING:
        return lit(True)
    return value.isNull() | narrowest_type_index(value).isin(
        *range(min(type_index, INT), type_index + 1)
    )
