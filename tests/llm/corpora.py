"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import physical_plan

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *"digest key row kept keep_id group_size place node root score spans leaks graded".split(),
    *"entities host path wrapper length ids number n_shingles sketch".split(),
    "a.b c",
)
_SYLLABLES = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]


def words(seed: object, word_count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(word_count)
    ]


def generate_text(seed: object, word_count: int = 60) -> str:
    return " ".join(words(seed, word_count))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("own").alias(name) for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a `doc_id`, `text` DataFrame with extra columns that collide with operator columns."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, a null ID, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, generate_text("long", 150_000)),
        (None, generate_text("no id")),
        (5, generate_text("twice")),
        (5, generate_text("twice")),
        (6, generate_text("one")),
        (6, generate_text("another")),
    ]


EDGE_CASE_IDS = [None, 1, 2, 3, 4, 5, 5, 6, 6]


def assert_built_in_only(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "NestedLoop")
    )
