"""Read and validate weather JSON documents, whose `daily` field holds one array per metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelake.functions.text import is_date
from farelake.schema import WEATHER_ARRAYS, WEATHER_METRICS

VALID = "valid"

# Spark stops parsing after the first JSON value, so wrap the payload in an array with a sentinel
# (`seal`). The sentinel is the second and last element only if the payload is a single complete
# object with no trailing content.
_PARSED_WITH_SENTINEL = """
    from_json(
        concat('[', payload, ',{"seal":', CAST(xxhash64(payload) AS string), '}]'),
        'array<struct<seal: bigint>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
_IS_SINGLE_JSON_OBJECT = """
    size(sealed) = 2 AND get(sealed, 0) IS NOT NULL AND get(sealed, 1).seal = xxhash64(payload)"""

# Parse the arrays as variants: a typed schema would silently coerce the string "1.5" to a number.
_DAILY_FIELDS_DDL = ", ".join(f"{name}: variant" for name in ("time", *WEATHER_ARRAYS))
_DAILY = f"from_json(payload, 'daily struct<{_DAILY_FIELDS_DDL}>').daily"
_NUMERIC_ARRAY_PATTERN = r"\AARRAY<(VOID|BIGINT|DOUBLE|DECIMAL\([0-9,]+\))>\z"


def _extract_field_sql(name: str, data_type: str) -> str:
    return f"try_variant_get(members.{name}, '$', '{data_type}')"


# Null if a field is missing or not an array. Elements are cast leniently here and validated below.
_ARRAYS = {"dates": _extract_field_sql("time", "array<string>")} | {
    column: _extract_field_sql(name, "array<double>")
    for name, column in WEATHER_ARRAYS.items()
}

# Maps each failure reason, in order of precedence, to the conditions required to pass that check.
_VALIDATION_RULES = {
    "not_json": [_IS_SINGLE_JSON_OBJECT],
    "no_daily": ["members IS NOT NULL"],
    "missing_array": [f"arrays.{name} IS NOT NULL" for name in _ARRAYS],
    "ragged": [f"size(arrays.{name}) = size(arrays.dates)" for name in WEATHER_METRICS],
    "bad_value": [
        f"forall(arrays.dates, day -> {is_date('day')})",
        *(
            f"schema_of_variant({_extract_field_sql(name, 'variant')}) RLIKE r'{_NUMERIC_ARRAY_PATTERN}'"
            for name in WEATHER_ARRAYS
        ),
    ],
}


def read_documents(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively read one row per file: `path`, `payload` and `doc_id`, if the path has one."""
    files = spark.read.text(list(folders), wholetext=True, recursiveFileLookup=True)
    return files.selectExpr(
        "try_cast(regexp_extract(_metadata.file_path, '/doc_id=([^/]+)/') AS bigint) AS doc_id",
        "_metadata.file_path AS path",
        "value AS payload",
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Validate each `payload`, adding a `verdict` and, if valid, its typed arrays in `daily`.

    For an invalid payload, `verdict` is the first failed check: `not_json`, `no_daily`,
    `missing_array`, `ragged` or `bad_value`. Arrays of unequal length are never padded.
    """
    when_clauses = " ".join(
        f"WHEN ({' AND '.join(conditions)}) IS NOT TRUE THEN '{reason}'"
        for reason, conditions in _VALIDATION_RULES.items()
    )
    arrays = ", ".join(f"{expr} AS {name}" for name, expr in _ARRAYS.items())
    parsed = f"struct({_PARSED_WITH_SENTINEL} AS sealed, {_DAILY} AS members)"
    # Single-row generators block predicate pushdown, which would re-evaluate these expressions.
    return (
        documents.selectExpr("*", f"inline(array({parsed}))")
        .selectExpr("*", f"explode(array(struct({arrays}))) AS arrays")
        .selectExpr(
            "*", f"explode(array(CASE {when_clauses} ELSE '{VALID}' END)) AS verdict"
        )
        .selectExpr("*", f"if(verdict = '{VALID}', arrays, NULL) AS daily")
        .drop("sealed", "members", "arrays")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Apply `validate_documents` to HTTP responses, marking any non-200 status as `http_error`."""
    return validate_documents(responses).withColumns(
        {
            "verdict": F.expr("if(http_status = 200, verdict, 'http_error')"),
            "daily": F.expr("if(http_status = 200, daily, NULL)"),
        }
    )


def filter_invalid_documents(validated: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with the reason in `verdict`."""
    return validated.filter(col("verdict") != VALID).drop("daily")


def explode_daily_entries(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode valid documents into one row per array index: `entry_no`, `date` and the metrics."""
    arrays = ", ".join(f"daily.{name}" for name in ("dates", *WEATHER_METRICS))
    entries = validated.selectExpr(
        *passthrough_cols, f"posexplode(arrays_zip({arrays})) AS (entry_no, entry)"
    )
    return entries.selectExpr(
        *passthrough_cols,
        "entry_no",
        "CAST(entry.dates AS timestamp_ntz) AS date",
        *(f"entry.{metric} AS {metric}" for metric in WEATHER_METRICS),
    )
