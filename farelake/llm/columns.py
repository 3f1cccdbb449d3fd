"""Column expressions shared by several operators."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    substr,
    transform,
    unhex,
)


def empty_if_null(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def readable(col_name: str) -> Column:
    """Apply `empty_if_null` and replace invalid UTF-8 bytes, which Python cannot decode."""
    return make_valid_utf8(empty_if_null(col_name))


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of UTF-8 text."""
    return unhex(sha2(text, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of per element inside a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers.

    Uses a Hillis-Steele scan, which doubles the stride at each step. That takes O(n log n)
    operations, whereas appending to an accumulator would copy it n times.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array, apply_step)

    return let(values, scan)


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) for constant-time indexing."""
    return encode(text, "UTF-32")


def between(encoded: Column, start: Column, end: Column) -> Column:
    """Decode code points [`start`, `end`) from the output of `encode_fixed_width`."""
    byte_slice = substr(encoded, 4 * start + 1, 4 * (end - start))
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")
