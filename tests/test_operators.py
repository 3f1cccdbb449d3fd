"""Tests comparing skew-resistant operators with brute-force results on data with a hot key."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from farelake.operators.chains import compute_chain_depths
from farelake.operators.ordering import (
    split_by_range,
    with_blocks,
    with_index,
    with_running_max,
    with_running_sum,
)
from farelake.operators.quantiles import histogram, quantiles
from farelake.operators.regression import least_squares
from farelake.operators.sampling import stratified_sample
from farelake.operators.timeline import (
    count_neighbours,
    merge_sessions,
    build_partial_sessions,
    with_next_event,
)
from tests.builders import at, collect_rows, collect_values

TIME_TOLERANCE = timedelta(minutes=5)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def moments(chance) -> list[tuple]:
    """Return (key, instant, event_id) rows spanning a spring-forward DST transition.

    Includes duplicate timestamps and gaps equal to or one microsecond from TIME_TOLERANCE.
    """
    start = at("2021-03-13 18:00")
    offsets = (
        TIME_TOLERANCE * chance.randrange(300)
        + timedelta(microseconds=chance.randrange(2))
        for _ in range(500)
    )
    random_events = [
        (chance.choice([1, 1, 1, 2]), start + offset) for offset in offsets
    ]
    return [
        (*event, event_id)
        for event_id, event in enumerate(random_events + [(1, start)] * 200)
    ]


def events(spark, rows):
    return spark.createDataFrame(
        rows, "key int, instant timestamp_ntz, event_id bigint"
    )


def test_index_is_contiguous_regardless_of_partitioning(spark, chance):
    ids = [-(2**63), *range(500), *(2**62 + n for n in range(500)), 2**63 - 1]
    shuffled_df = spark.createDataFrame(
        [(n,) for n in chance.sample(ids, len(ids))], "id bigint"
    )
    for num_partitions in (1, 13):
        assert collect_rows(
            with_index(shuffled_df.repartition(num_partitions), "id")
        ) == list(enumerate(ids))
    assert collect_rows(with_index(shuffled_df.limit(0), "id")) == []


def test_blocks_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(30_000).selectExpr("if(id < 20000, id, id * id * id) AS id")
    assert (
        max(
            collect_values(
                with_blocks(skewed_df, "id").groupBy("block").count(), "count"
            )
        )
        < 2000
    )


def test_split_by_range_includes_every_row_exactly_once(spark):
    df = spark.range(100).selectExpr("greatest(id, 50) AS id")
    splits = [
        collect_values(split_df, "id") for split_df in split_by_range(df, "id", 4)
    ]
    assert len(splits) > 1 and sum(splits, []) == collect_values(df, "id")


def test_running_aggregates_span_blocks_and_handle_null_keys(spark, chance):
    rows = [
        (chance.choice([None, None, None, 1, 2]), n, chance.randrange(-99, 99))
        for n in range(2000)
    ]
    blocks_df = with_blocks(
        spark.createDataFrame(rows, "key int, id int, value int"), "id"
    )
    for operator, combine in ((with_running_sum, int.__add__), (with_running_max, max)):
        expected = {}
        for key in (None, 1, 2):
            _, ids, values = zip(*(row for row in rows if row[0] == key))
            expected.update(zip(ids, accumulate(values, combine)))
        result_df = operator(blocks_df, ["key"], "id", col("value"), "so_far")
        assert dict(collect_rows(result_df, "id", "so_far")) == expected


def test_quantiles_are_exact(spark, chance):
    groups = {
        "distinct": [chance.gauss(0, 100) for _ in range(3000)],
        "mostly equal": [5.0] * 1000 + [chance.random() * 10 for _ in range(500)],
        "one": [-3.0],
        "two": [1.0, 2.0],
    }
    df = spark.createDataFrame(
        [(key, x) for key in groups for x in groups[key]], ["key", "x"]
    )
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    result = collect_rows(
        quantiles(histogram(df, ["key"], col("x")), ["key"], probabilities)
    )
    assert [key for key, *_ in result] == list(groups)
    for key, size, *actual in result:
        assert size == len(groups[key])
        assert actual == pytest.approx(
            np.quantile(groups[key], list(probabilities.values())), abs=1e-9
        )


def test_next_event_is_strictly_later_and_within_tolerance(spark, moments):
    probes = [*moments, (None, moments[0][1], -1), (9, moments[0][1], -2)]
    expected = {}
    for key, instant, probe_id in probes:
        candidates = [
            (time, n)
            for k, time, n in moments
            if k == key and instant < time <= instant + TIME_TOLERANCE
        ]
        expected[probe_id] = min(candidates)[1] if candidates else None
    probes_df = events(spark, probes).withColumnRenamed("event_id", "probe")
    result_df = with_next_event(
        probes_df, events(spark, moments), ["key"], TIME_TOLERANCE
    )
    assert collect_rows(result_df, "probe", "next_id") == sorted(expected.items())


def test_neighbours_are_counted_across_time_bucket_boundaries(spark, moments):
    counts = Counter(event[:2] for event in moments)
    assert collect_rows(
        count_neighbours(events(spark, moments), ["key"], TIME_TOLERANCE)
    ) == sorted(
        (
            key,
            instant,
            count,
            sum(
                k == key and abs(time - instant) <= TIME_TOLERANCE
                for k, time, _ in moments
            )
            - 1,
        )
        for (key, instant), count in counts.items()
    )


def test_sessions_split_only_when_gap_exceeds_tolerance(spark, moments):
    expected = []
    for key, instant, _ in sorted(moments):
        if (
            expected
            and expected[-1][0] == key
            and instant - expected[-1][2] <= TIME_TOLERANCE
        ):
            expected[-1] = (key, expected[-1][1], instant, expected[-1][3] + 1)
        else:
            expected.append((key, instant, instant, 1))
    partial_sessions_df = build_partial_sessions(
        events(spark, moments), ["key"], TIME_TOLERANCE
    )
    assert (
        collect_rows(merge_sessions(partial_sessions_df, ["key"], TIME_TOLERANCE))
        == expected
    )


def test_computes_root_and_depth_for_chains_of_varying_length(spark, chance):
    ids = iter(chance.sample(range(10_000), 1000))
    chains = [[next(ids) for _ in range(length)] for length in (2, 3, 4, 5, 8, 9, 130)]
    edges = [(node, previous) for chain in chains for previous, node in pairwise(chain)]
    result_df = compute_chain_depths(
        spark.createDataFrame(edges, "node bigint, previous bigint")
    )
    assert collect_rows(result_df) == sorted(
        (node, chain[0], depth)
        for chain in chains
        for depth, node in enumerate(chain[1:], start=1)
    )


def test_stratified_sample_has_exact_size_per_stratum(spark):
    sizes = {0: 20_001, 1: 100, 2: 101, 3: 1}
    df = spark.createDataFrame(list(sizes.items()), "stratum int, size int").selectExpr(
        "stratum",
        "explode(sequence(stratum * 100000, stratum * 100000 + size - 1)) AS id",
    )
    sample = collect_rows(stratified_sample(df, ["stratum"], "id", 100, seed=1))
    weights = defaultdict(list)
    for stratum, _, weight in sample:
        weights[stratum].append(weight)
    for stratum, size in sizes.items():
        assert len(weights[stratum]) == math.ceil(size / 100)
        assert sum(weights[stratum]) == pytest.approx(size)
    assert (
        collect_rows(
            stratified_sample(df.repartition(5), ["stratum"], "id", 100, seed=1)
        )
        == sample
    )
    assert collect_rows(stratified_sample(df, ["stratum"], "id", 100, seed=2)) != sample


def test_least_squares_matches_numpy_and_returns_null_when_rank_deficient(
    spark, chance
):
    noisy_rows = [
        (1e6 + chance.random(), chance.gauss(0, 1), chance.gauss(0, 5))
        for _ in range(300)
    ]
    groups = {
        "noisy": [*noisy_rows, (None, 1.0, 1e9)],
        "collinear": [(x, 0.1 * x + 0.7, y) for _, x, y in noisy_rows],
        "constant": [(0.1, x, y) for _, x, y in noisy_rows],
        "too few": noisy_rows[:2],
        "none": [(None, None, None)],
    }
    rows = [(key, *row) for key in groups for row in groups[key]]
    observations_df = spark.createDataFrame(
        rows, "key string, a double, b double, y double"
    )
    result_df = least_squares(
        observations_df, ["key"], "y", {"per_a": "a", "per_b": "b"}
    )
    fits = {key: rest for key, *rest in result_df.collect()}

    a, b, y = np.array(noisy_rows).T
    (intercept, *slopes), (rss,), *_ = np.linalg.lstsq(
        np.c_[np.ones(300), a - 1e6, b], y
    )
    expected = [300, intercept - 1e6 * slopes[0], *slopes, math.sqrt(rss / 300)]
    assert fits.pop("noisy") == pytest.approx(expected, rel=1e-6)
    sizes = {"collinear": 300, "constant": 300, "too few": 2, "none": 0}
    assert fits == {key: [size, None, None, None, None] for key, size in sizes.items()}
