"""Parse numbers and text from manually entered values. Invalid input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Windows-1252 differs from Latin-1 only in these bytes.
_CONTROL_BYTES = bytes(range(0x80, 0xA0))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def extract_digits(text: Column | str) -> Column:
    """Extract the digits 0-9 from ``text``, or return null if it has none."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]+", ""))


def whole_number(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.regexp_extract(trim_whitespace(text), _INTEGER_PATTERN, 0).try_cast(
        "bigint"
    )


def decimal_number(text: Column | str) -> Column:
    """Parse a decimal string as a finite double. A plain cast would also accept ``NaN``, ``Infinity`` and ``1d``."""
    number = F.regexp_extract(trim_whitespace(text), _DECIMAL_PATTERN, 0).try_cast(
        "double"
    )
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e999 into NaN.
    return F.nanvl(number % math.inf, F.lit(None))


def decode_text(raw_bytes: Column | str, is_utf8: Column) -> Column:
    """Decode bytes as UTF-8 if ``is_utf8`` is true, otherwise as Windows-1252. Invalid bytes become U+FFFD."""
    cp1252_text = F.translate(
        F.decode(raw_bytes, "ISO-8859-1"),
        _CONTROL_BYTES.decode("latin-1"),
        _CONTROL_BYTES.decode("cp1252", errors="replace"),
    )
    return F.when(
        is_utf8, F.make_valid_utf8(F.call_function("string", raw_bytes))
    ).otherwise(cp1252_text)
