"""Validation and parsing of CSV fields. Values are not trimmed, and digits must be ASCII.

These functions are applied to every field of wide records, so they take and return SQL expression
strings: Spark parses one long expression far faster than Python can build it from Column objects.
"""

# Strings that spreadsheets and DataFrame libraries write for a missing value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

# Allow at most 15 integer digits, which a double can always represent exactly.
_NUMBER_PATTERN = r"[+-]?+(?:\d{1,15}+(?:\.\d*+)?+|\.\d++)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def quoted(name: str) -> str:
    """Quote and escape an arbitrary header name for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(expr: str) -> str:
    """Check whether a value is null or exactly matches a missing-value marker."""
    return f"({expr} IS NULL OR {expr} IN ({_MISSING_MARKERS_SQL}))"


def null_if_missing(expr: str) -> str:
    """Replace missing-value markers with null."""
    return f"if({expr} IN ({_MISSING_MARKERS_SQL}), NULL, {expr})"


def is_number(expr: str) -> str:
    """Check for a plain decimal number with no exponent, thousands separator or unit."""
    return rf"({expr} RLIKE r'\A{_NUMBER_PATTERN}\z')"


def has_fraction(expr: str) -> str:
    """Check whether a number has a non-zero digit after the decimal point."""
    return rf"({expr} RLIKE r'\.0*[1-9]')"


def is_date(expr: str) -> str:
    """Check for a valid date in yyyy-MM-dd format."""
    return rf"({expr} RLIKE r'\A{_DATE_PATTERN}\z' AND try_cast({expr} AS date) IS NOT NULL)"


def is_timestamp(expr: str) -> str:
    """Check for a valid wall-clock timestamp in yyyy-MM-dd HH:mm:ss format."""
    matches_format = rf"{expr} RLIKE r'\A{_DATE_PATTERN} {_TIME_PATTERN}\z'"
    return f"({matches_format} AND try_cast({expr} AS timestamp_ntz) IS NOT NULL)"


def is_castable(expr: str, data_type: str, allow_truncation: bool = True) -> str:
    """Check whether a value is missing or can be cast to `data_type`. The result is never null.

    If `allow_truncation` is false, 1.0 is still a valid bigint but 1.9 is not.
    """
    if data_type == "string":
        return "true"
    is_valid = is_timestamp(expr) if data_type == "timestamp_ntz" else is_number(expr)
    if data_type == "bigint" and not allow_truncation:
        is_valid = f"({is_valid} AND NOT {has_fraction(expr)})"
    return f"({is_valid} OR {is_missing(expr)})"


def parse(expr: str, data_type: str) -> str:
    """Cast a value that passes `is_castable` to `data_type`. Bigints are truncated toward zero."""
    if data_type != "bigint":
        return f"try_cast({null_if_missing(expr)} AS {data_type})"
    # Truncating the string is exact, whereas casting via double would round 0.999... up to 1.
    integer_part = f"try_cast(substring_index({expr}, '.', 1) AS bigint)"
    return f"if({is_missing(expr)}, NULL, coalesce({integer_part}, 0))"


def parse_double_preserving_integer_part(expr: str) -> str:
    """Parse to the nearest double with the same integer part, so 1.999... stays below 2."""
    value = parse(expr, "double")
    integer_part = parse(expr, "bigint")
    return (
        f"if(abs({value}) >= abs({integer_part}) + 1, {value} * {1 - 2**-52}D, {value})"
    )
