"""The typed columns that the fields of a layer's attribute table become."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelreach.functions.text import decimal_number, whole_number

FIELD_TYPES = ("string", "bigint", "double", "date", "boolean")
# How the dBase format writes a date and a truth value.
DATE_PATTERN = "^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})"
BOOLEAN_VALUES = dict.fromkeys("TtYy", True) | dict.fromkeys("FfNn", False)

# A long holds every number of so many digits.
_MAX_INTEGER_DIGITS = 18


def field_type(letter: str, width: int, decimal_places: int) -> str:
    """The type of a field, by its entry in the header alone."""
    if letter in ("N", "F"):
        return (
            "bigint"
            if decimal_places == 0 and width <= _MAX_INTEGER_DIGITS
            else "double"
        )
    return {"D": "date", "L": "boolean"}.get(letter, "string")


def cast_cell(text: Column, kind: str) -> Column:
    """A cell's text as one of the ``FIELD_TYPES``; null if it is empty, unreadable or not finite."""
    if kind == "date":
        digits = F.regexp_extract(text, rf"{DATE_PATTERN}\z", 0)
        return F.regexp_replace(digits, DATE_PATTERN, "$1-$2-$3").try_cast("date")
    if kind == "boolean":
        return F.create_map(
            *(F.lit(part) for pair in BOOLEAN_VALUES.items() for part in pair)
        )[text]
    return (
        whole_number(text)
        if kind == "bigint"
        else decimal_number(text) if kind == "double" else text
    )


def column_names(fields: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """The fields' names in lower case. One that is empty, reserved or taken gains underscores until it is free."""
    names, taken = [], {"", *reserved}
    for name in map(str.lower, fields):
        while name in taken:
            name += "_"
        names.append(name)
        taken.add(name)
    return names
