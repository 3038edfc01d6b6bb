"""Plant keys: latitude and longitude as two big-endian doubles in unpadded URL-safe base64.

Spark has no function to reinterpret bytes as a double, so the IEEE 754 fields are packed and
unpacked arithmetically. Every step is exact, because it only scales by powers of two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    concat,
    conv,
    floor,
    greatest,
    lit,
    log2,
    lpad,
    make_valid_utf8,
    regexp_replace,
    rint,
    shiftleft,
    shiftright,
    signum,
    substring,
    translate,
    unbase64,
    unhex,
    when,
)

_KEY_PATTERN = r"^[A-Za-z0-9_-]{22}\z"

# A double is +/-significand * 2^(exponent - 52); the exponent is stored above the 52 fraction bits.
_FRACTION_BITS = 52
_MIN_EXPONENT = -1022
_SIGN_BIT = -(2**63)


def decode_key_bytes(key: Column) -> Column:
    """Decode a key into 16 bytes, or return null if it is malformed."""
    return when(key.rlike(_KEY_PATTERN), unbase64(translate(key, "-_", "+/")))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def decode_coordinates(data: Column) -> tuple[Column, Column]:
    """Decode latitude and longitude from `decode_key_bytes` output. NaN decodes as infinity."""
    return _decode_double(substring(data, 1, 8)), _decode_double(substring(data, 9, 8))


def encode_coordinates(latitude: Column, longitude: Column) -> Column:
    """Encode coordinates as a plant key, or return null if either is null."""
    data = concat(_encode_double(latitude), _encode_double(longitude))
    return translate(base64(data), "+/=", "-_")


def format_coordinates(latitude: Column, longitude: Column) -> Column:
    """Format coordinates to four decimals with trailing zeros trimmed, like `-17.25,-120.0`."""
    return concat(
        _format_four_decimals(latitude), lit(","), _format_four_decimals(longitude)
    )


def _decode_double(data: Column) -> Column:
    bits = conv(F.hex(data), 16, -10).cast("bigint")
    unsigned = bits.bitwiseAND(~_SIGN_BIT)
    exponent_offset = greatest(shiftright(unsigned, _FRACTION_BITS) - 1, lit(0))
    significand = unsigned - shiftleft(exponent_offset, _FRACTION_BITS)
    scale = F.pow(2.0, exponent_offset + _MIN_EXPONENT - _FRACTION_BITS)
    return when(bits < 0, -1.0).otherwise(1.0) * significand * scale


def _encode_double(value: Column) -> Column:
    significand, exponent = _decompose_double(value)
    unsigned = shiftleft(exponent - _MIN_EXPONENT, _FRACTION_BITS) + significand
    bits = unsigned + when(_is_negative(value), _SIGN_BIT).otherwise(0)
    return unhex(lpad(F.hex(bits), 16, "0"))


def _decompose_double(value: Column) -> tuple[Column, Column]:
    """Return the significand and exponent of a finite double."""
    magnitude = F.abs(value)
    rounded_log2 = rint(log2(magnitude)).cast("bigint")
    exponent = greatest(
        rounded_log2 - (magnitude < F.pow(2.0, rounded_log2)).cast("int"),
        lit(_MIN_EXPONENT),
    )
    return (magnitude / F.pow(2.0, exponent) * 2.0**_FRACTION_BITS).cast(
        "bigint"
    ), exponent


def _is_negative(value: Column) -> Column:
    """Check for a negative sign, including -0.0, which comparisons cannot distinguish from 0.0."""
    return value.cast("string").startswith("-")


def _format_four_decimals(degrees: Column) -> Column:
    """Format a double to four decimals, rounding its exact binary value.

    Spark's built-ins round the shortest decimal representation, which goes the wrong way for about
    half of all coordinates ending in a fifth decimal of 5. Here the double is split into a float
    and a remainder, which can each be scaled exactly, to compare it with the rounding midpoint.
    """
    magnitude = F.abs(degrees)
    float_part = magnitude.cast("float").cast("double")
    midpoint = floor(magnitude * 10_000) + 0.5
    direction = signum(
        (float_part * 10_000 - midpoint) + (magnitude - float_part) * 10_000
    )
    digits = (
        (rint(midpoint + direction / 2) / 10_000).cast("decimal(18,4)").cast("string")
    )
    sign = when(_is_negative(degrees), "-").otherwise("")
    return concat(sign, regexp_replace(digits, r"0{1,3}$", ""))
