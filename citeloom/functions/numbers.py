"""Numeric parsing, arithmetic and hashing expressions that never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

_NUMBER_PATTERN = r"\A\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"
_PLAIN_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_MANTISSA_BITS = 53


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a double; return null for any other string."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def plain_decimal(text: Column) -> Column:
    """Like :func:`parse_number`, but accept only the form ``-12.5``, so ids such as ``12e4`` are not parsed."""
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place. Integer arithmetic rounds exactly half up."""
    return call_function("div", part * 2000 + total, total * 2) / 10


def deterministic_uniform(key: Column, salt: str, seed: int) -> Column:
    """Hash the key to a uniform value in [0, 1) that is stable across reruns and task retries.

    Different salts produce independent values.
    """
    bits = shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def fingerprint(*columns: Column | str) -> Column:
    """Return a SHA-256 digest of the columns, for use as a compact, collision-resistant key."""
    return unhex(sha2(to_json(struct(*columns)), 256))
