"""Type inference, validation and casting for records with raw string fields."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    when,
)

from farelake.functions import text
from farelake.functions.text import quoted
from farelake.runtime import compact_partitions
from farelake.schema import Types

# Readers store the raw line in this column when it cannot be parsed into the header's fields.
CORRUPT_RECORD = "broken_line"
WELL_FORMED = "well_formed"

# Value classes, in the order that `detect_types` reports them.
VALUE_CLASSES = (
    "missing_values",
    "whole_values",
    "decimal_values",
    "time_values",
    "text_values",
)


@dataclass(frozen=True)
class RecordFormat:
    """Expected types for string columns. Unlisted columns pass through unchanged.

    `check` validates the records once; `accepted` and `rejected` then select the rows to load and
    to quarantine. If `cut_fractions` is false, a record with 1.9 in a bigint column is rejected.
    `cut_later` lists columns that, if parsed as doubles here, are truncated to integers downstream.
    """

    types: Types
    cut_fractions: bool = True
    cut_later: Collection[str] = ()

    def check(self, df: DataFrame) -> DataFrame:
        """Validate each record and add the boolean column `well_formed`."""
        predicate = " AND ".join(["true", *self._requirements(df).values()])
        return df.withColumn(WELL_FORMED, expr(predicate))

    def accepted(self, checked_df: DataFrame) -> DataFrame:
        """Return the well-formed records, cast to the expected types."""
        return self.typed(
            checked_df.filter(WELL_FORMED).drop(WELL_FORMED, CORRUPT_RECORD)
        )

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast records that are known to be valid to the expected types."""
        return df.selectExpr(
            *(f"{self._value(name)} AS {quoted(name)}" for name in df.columns)
        )

    def rejected(self, checked_df: DataFrame) -> DataFrame:
        """Return malformed records as is, with `reasons` mapping invalid columns to raw values."""
        rules = self._requirements(checked_df)
        invalid_values = (
            f"if({rule}, NULL, {quoted(name)})" for name, rule in rules.items()
        )
        reasons = map_from_arrays(
            lit(list(rules)), expr(f"array({', '.join(invalid_values)})")
        )
        malformed_df = compact_partitions(
            checked_df.filter(f"NOT {WELL_FORMED}").drop(WELL_FORMED)
        )
        return malformed_df.withColumn(
            "reasons", map_filter(reasons, lambda _, raw: raw.isNotNull())
        )

    def read(self, df: DataFrame) -> DataFrame:
        """Validate and cast records, dropping malformed ones instead of quarantining them."""
        return self.accepted(self.check(df))

    def _value(self, name: str) -> str:
        if name not in self.types:
            return quoted(name)
        if self.types[name] == "double" and name in self.cut_later:
            return text.parse_double_preserving_integer_part(quoted(name))
        return text.parse(quoted(name), self.types[name])

    def _requirements(self, df: DataFrame) -> dict[str, str]:
        rules = {
            name: text.is_castable(quoted(name), self.types[name], self.cut_fractions)
            for name in df.columns
            if name in self.types
        }
        if CORRUPT_RECORD in df.columns:
            rules[CORRUPT_RECORD] = f"{CORRUPT_RECORD} IS NULL"
        return rules


def detect_types(
    df: DataFrame, columns: Sequence[str], always_text: Collection[str] = ()
) -> DataFrame:
    """Infer the narrowest type that can represent all values of each string column.

    Unlike Spark's schema inference, this recognises every null marker and never infers a
    timezone-aware timestamp. Returns one row per column with `column_name`, `detected_type` and a
    count per value class.
    """
    missing_class, integer_class, decimal_class, timestamp_class, text_class = range(
        len(VALUE_CLASSES)
    )
    value_class_expr = f"""
        CASE WHEN {text.is_number("value")} THEN if(contains(value, '.'), {decimal_class}, {integer_class})
             WHEN {text.is_missing("value")} THEN {missing_class}
             WHEN {text.is_timestamp("value")} THEN {timestamp_class}
             ELSE {text_class} END AS value_class"""
    values_df = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "value"
    )
    # Add one unclassified row per column so that an empty file still reports its columns.
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    count_exprs = (
        expr(f"count_if(value_class = {class_id}) AS {name}")
        for class_id, name in enumerate(VALUE_CLASSES)
    )
    counts_df = (
        values_df.selectExpr("column_name", value_class_expr)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*count_exprs)
    )
    narrowest_type = expr("""
        CASE WHEN text_values > 0 THEN 'string'
             WHEN time_values > 0 AND whole_values + decimal_values > 0 THEN 'string'
             WHEN time_values > 0 THEN 'timestamp_ntz'
             WHEN decimal_values > 0 THEN 'double'
             WHEN whole_values > 0 THEN 'bigint'
             ELSE 'string' END""")
    detected_type = when(
        col("column_name").isin(list(always_text)), "string"
    ).otherwise(narrowest_type)
    return counts_df.select(
        "column_name", detected_type.alias("detected_type"), *VALUE_CLASSES
    )


def narrow_format(valid_df: DataFrame, declared_types: Types) -> RecordFormat:
    """Infer types as `detect_types` would, for records already validated against `declared_types`.

    Declared string columns remain strings. Every value is either missing or of its declared type,
    so one cheap aggregation is enough.
    """
    types = {
        name: declared_types[name]
        for name in valid_df.columns
        if name in declared_types
    }
    has_decimal_exprs = (
        f"max(if({text.is_missing(quoted(name))}, NULL, contains({quoted(name)}, '.')))"
        for name in types
    )
    for name, has_decimal in zip(
        list(types), valid_df.selectExpr(*has_decimal_exprs, "count(*)").first()
    ):
        if has_decimal is None:
            types[name] = "string"
        elif types[name] in ("bigint", "double"):
            types[name] = "double" if has_decimal else "bigint"
    return RecordFormat(
        types, cut_later=[name for name in types if declared_types[name] == "bigint"]
    )


def cast_to_detected_types(
    df: DataFrame, always_text: Collection[str] = ()
) -> DataFrame:
    """Cast string columns to their inferred types.

    Columns that remain strings keep their raw values, including null markers. An unparseable line
    is kept as a row with `broken_line` set and all other fields null.
    """
    data_cols = [name for name in df.columns if name != CORRUPT_RECORD]
    if CORRUPT_RECORD in df.columns:
        is_parsed = isnull(CORRUPT_RECORD)
        df = df.withColumns(
            {name: when(is_parsed, col(quoted(name))) for name in data_cols}
        )
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name in data_cols
    ]
    types_df = detect_types(df, string_cols, always_text).filter(
        "detected_type <> 'string'"
    )
    return RecordFormat(
        dict(types_df.select("column_name", "detected_type").collect())
    ).typed(df)
