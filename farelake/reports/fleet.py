"""Fleet activity reports: net flow by zone, concurrent trips, wait times and trip chaining."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from farelake.functions.clock import timestamp_at_hour, seconds
from farelake.functions.numbers import zero_if_null
from farelake.operators.chains import compute_chain_depths
from farelake.operators.conform import has_route, has_plausible_duration
from farelake.operators.timeline import count_neighbours, with_next_event
from farelake.schema import DROPOFF, PICKUP, ROUTE
from farelake.sources import dataset


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pickups and drop-offs per zone, with cumulative net inflow since midnight."""
    trips = dataset.month_trips(spark, data_dir).filter(
        has_route() & has_plausible_duration()
    )
    events = trips.selectExpr(
        f"stack(2, pulocationid, {PICKUP}, true, dolocationid, {DROPOFF}, false)"
        " AS (locationid, instant, is_pickup)"
    )
    hourly_counts = events.groupBy(
        "locationid", expr("date(instant) AS day"), expr("hour(instant) AS hour")
    ).agg(
        expr("count_if(is_pickup) AS pickups"),
        expr("count_if(NOT is_pickup) AS dropoffs"),
    )
    day_window = Window.partitionBy("locationid", "day").orderBy("hour")
    return hourly_counts.select(
        "locationid",
        timestamp_at_hour(col("day"), col("hour")).alias("hour_start"),
        "pickups",
        "dropoffs",
        F.sum(col("dropoffs") - col("pickups")).over(day_window).alias("running_net"),
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak concurrent trip count, time of the peak and total occupied hours.

    Uses a sweep line over +1/-1 deltas summed per timestamp. The maximum running sum is computed
    for each hour in parallel, so only a day's 24 hourly results are combined in a single task.
    """
    trips = dataset.month_trips(spark, data_dir).filter(has_plausible_duration())
    # The running count resets daily, so a trip spanning midnight gets a second +1 at midnight.
    deltas = trips.selectExpr(
        PICKUP, DROPOFF, f"CAST(date({PICKUP}) + 1 AS timestamp_ntz) AS midnight"
    ).selectExpr(
        f"""stack(3,
            {PICKUP}, 1, least({DROPOFF}, midnight) - {PICKUP},
            if({DROPOFF} > midnight, midnight, NULL), 1, {DROPOFF} - midnight,
            nullif({DROPOFF}, midnight), -1, NULL) AS (instant, change, length)"""
    )
    net_deltas = (
        deltas.filter("instant IS NOT NULL")
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"),
            F.sum(seconds(col("length"))).alias("seconds"),
        )
        .selectExpr("*", "date(instant) AS calendar_date", "hour(instant) AS hour")
    )
    hour_window = Window.partitionBy("calendar_date", "hour").orderBy("instant")
    hourly_peaks = (
        net_deltas.withColumn("rise", F.sum("change").over(hour_window))
        .groupBy("calendar_date", "hour")
        .agg(
            expr("sum(change) AS change"),
            expr("sum(seconds) AS seconds"),
            expr("max(rise) AS rise"),
            expr("min(struct(-rise, instant)).instant AS instant"),
        )
    )
    running_total = F.sum("change").over(
        Window.partitionBy("calendar_date").orderBy("hour")
    )
    return (
        hourly_peaks.withColumn(
            "under_way", running_total - col("change") + col("rise")
        )
        .groupBy("calendar_date")
        .agg(
            expr("max(under_way) AS peak_trips"),
            expr("min(struct(-under_way, instant)).instant AS peak_at"),
            expr("sum(seconds) / 3600 AS occupied_hours"),
        )
    )


def _with_next_trip(
    arrivals: DataFrame,
    departures: DataFrame,
    max_gap: timedelta,
    *extra_join_keys: str,
) -> DataFrame:
    """As-of join each arrival to the next departure from its drop-off zone within `max_gap`."""
    dropoffs = arrivals.selectExpr(
        "record_id", *extra_join_keys, "dolocationid AS zone", f"{DROPOFF} AS instant"
    )
    pickups = departures.filter("pulocationid IS NOT NULL").selectExpr(
        "record_id AS event_id",
        *extra_join_keys,
        "pulocationid AS zone",
        f"{PICKUP} AS instant",
    )
    return with_next_event(dropoffs, pickups, [*extra_join_keys, "zone"], max_gap)


def wait_to_next_pickup(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Return each drop-off's next pickup in the same zone within `max_gap`, and the wait time."""
    trips = dataset.month_trips(spark, data_dir)
    arrivals = trips.filter(f"dolocationid IS NOT NULL AND {DROPOFF} >= {PICKUP}")
    return _with_next_trip(arrivals, trips, max_gap).select(
        "record_id",
        col("zone").alias("dolocationid"),
        col("next_id").alias("next_record_id"),
        seconds(col("next_instant") - col("instant")).alias("wait_seconds"),
    )


def shareable_trips(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count trips that start within `max_gap` of another on the same route, per day and zone."""
    trips = dataset.month_trips(spark, data_dir).filter(has_route())
    neighbour_counts = count_neighbours(
        trips.withColumnRenamed(PICKUP, "instant"), ROUTE, max_gap
    )
    return neighbour_counts.groupBy(
        expr("date(instant) AS pickup_date"), "pulocationid"
    ).agg(
        expr("sum(events) AS trips"),
        expr("sum(if(neighbours > 0, events, 0)) AS shareable"),
        expr("sum(events * neighbours) AS partner_links"),
    )


def chain_trips_into_shifts(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Chain trips into inferred vehicle shifts, since the records have no vehicle ID.

    Each trip links to the same vendor's next pickup in its drop-off zone. If several trips match
    one pickup, the latest drop-off is kept, with ties broken by the smallest record ID.
    """
    trips = dataset.month_trips(spark, data_dir).filter(
        col("vendorid").isNotNull() & has_route() & has_plausible_duration()
    )
    links = (
        _with_next_trip(trips, trips, max_gap, "vendorid")
        .filter("next_id IS NOT NULL")
        .groupBy(col("next_id").alias("node"))
        .agg(
            expr("min(struct(next_instant - instant, record_id)).record_id AS previous")
        )
    )
    depths = compute_chain_depths(links)
    link_counts = depths.groupBy(col("head").alias("chain_id")).agg(
        count("*").alias("links")
    )
    chained_trips = trips.join(depths, col("record_id") == col("node"), "left").select(
        "record_id",
        coalesce("head", "record_id").alias("chain_id"),
        (zero_if_null("distance") + 1).alias("chain_position"),
    )
    return chained_trips.join(link_counts, "chain_id", "left").select(
        *chained_trips.columns, (zero_if_null("links") + 1).alias("chain_length")
    )
