"""DuckDB reference queries that compute the expected report output from the source tables."""

from farelake.sources.duckdb_sql import (
    ALL_MONTH_RECORDS,
    DROPOFF,
    VALID_DISTANCE,
    VALID_DURATION,
    HAS_ROUTE,
    METRIC_LIST,
    PICKUP,
    REVENUE,
    SECONDS,
    STORED_TRIPS,
    TRIPS,
    WEATHER_BY_DAY,
    ZONES,
)

_WITH_BOROUGH = f"(FROM {TRIPS} LEFT JOIN {ZONES} ON locationid = zone_id)"

DAILY_BOROUGH_SUMMARY = f"""
SELECT pickup_date, borough, count(*) AS trips, count(*) FILTER (payment_type = 1) AS card_trips,
    {REVENUE},
    avg(fare_amount) FILTER (isfinite(fare_amount) AND fare_amount > 0) AS avg_fare,
    avg(trip_distance) FILTER (isfinite(trip_distance) AND trip_distance > 0) AS avg_distance
FROM {_WITH_BOROUGH} GROUP BY 1, 2"""

BOROUGH_FLOW_MATRIX = f"""
SELECT trip.borough AS pickup_borough, destination.borough AS dropoff_borough, count(*) AS trips,
    {REVENUE}, count(*) / sum(count(*)) OVER (PARTITION BY trip.borough) AS origin_share
FROM {_WITH_BOROUGH} trip LEFT JOIN {ZONES} destination ON destination.locationid = dolocationid
GROUP BY 1, 2"""

TOP_ROUTES_PER_BOROUGH = f"""
SELECT source_month, borough,
    (row_number() OVER (PARTITION BY source_month, borough
        ORDER BY count(*) DESC, pulocationid, dolocationid))::INT AS route_rank,
    pulocationid, dolocationid, count(*) AS trips, {REVENUE}
FROM {TRIPS} JOIN (SELECT DISTINCT locationid, borough FROM {ZONES}) ON locationid = pulocationid
WHERE {HAS_ROUTE} AND borough IS NOT NULL
GROUP BY source_month, borough, pulocationid, dolocationid QUALIFY route_rank <= 10"""

FILTER_KEY_CUBE = f"""
SELECT vendorid, pulocationid, payment_type, passenger_count, count(*) AS trips, {REVENUE}
FROM {STORED_TRIPS} GROUP BY CUBE (1, 2, 3, 4) HAVING count(*) > 0"""

ZONE_TIP_RATES = f"""
SELECT zone_id AS pulocationid, count(*) AS card_trips, avg((tip_amount > 0)::INT) AS tipped_share,
    sum(tip_amount) / sum(fare_amount) AS tip_rate,
    median(tip_amount / fare_amount) AS median_tip_rate
FROM {TRIPS}
WHERE payment_type = 1 AND isfinite(fare_amount) AND fare_amount > 0
    AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY zone_id"""

AIRPORT_TRIP_SUMMARY = f"""
SELECT locationid, direction, source_month, count(*) AS trips, {REVENUE},
    count(*) FILTER (isfinite(airport_fee)) AS fee_known_trips,
    round(sum(airport_fee) FILTER (isfinite(airport_fee)), 2) AS airport_fees
FROM (SELECT *, unnest(['from', 'to']) AS direction,
        unnest([pulocationid, dolocationid]) AS locationid
      FROM {ALL_MONTH_RECORDS})
WHERE locationid IN (SELECT locationid FROM zone_lookup WHERE service_zone = 'Airport')
GROUP BY 1, 2, 3"""

WEEKDAY_HOUR_DEMAND = f"""
SELECT isodow(pickup_date)::INT AS day_of_week, hour({PICKUP})::INT AS pickup_hour,
    count(*) AS trips, count(*) / any_value(dates) AS trips_per_day,
    sum(trip_distance) FILTER (good) / (sum({SECONDS}) FILTER (good) / 3600) AS avg_speed_mph
FROM (SELECT *, {VALID_DISTANCE} AND {VALID_DURATION} AS good,
        count(DISTINCT pickup_date) OVER (PARTITION BY isodow(pickup_date)) AS dates
      FROM {TRIPS})
GROUP BY 1, 2"""

ZONE_MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT coalesce(pulocationid, 0) AS pulocationid, source_month, count(*) AS trips,
        (source_month || '-01')::DATE AS first_day,
        count(*) / day(last_day((source_month || '-01')::DATE)) AS trips_per_day
    FROM {ALL_MONTH_RECORDS} GROUP BY 1, 2)
SELECT now.* EXCLUDE (first_day),
    (rank() OVER (PARTITION BY now.source_month ORDER BY now.trips DESC))::INT AS zone_rank,
    now.trips_per_day / earlier.trips_per_day AS growth_factor
FROM months now LEFT JOIN months earlier ON earlier.pulocationid = now.pulocationid
    AND earlier.first_day = now.first_day - INTERVAL 1 MONTH"""

_DENSE_DAILY_COUNTS = f"""(
    WITH trips AS {TRIPS}
    SELECT zone_id AS pulocationid, pickup_date, count(record_id) AS trips
    FROM (SELECT zone_id, unnest((SELECT generate_series(min(pickup_date), max(pickup_date),
                INTERVAL 1 DAY) FROM trips))::DATE AS pickup_date
          FROM (SELECT DISTINCT zone_id FROM trips))
    LEFT JOIN trips USING (zone_id, pickup_date) GROUP BY zone_id, pickup_date)"""

ROLLING_ZONE_DEMAND = f"""
SELECT *, avg(trips) OVER (zone ROWS 6 PRECEDING) AS avg_7_days,
    lag(trips, 7) OVER zone AS trips_week_before
FROM {_DENSE_DAILY_COUNTS} WINDOW zone AS (PARTITION BY pulocationid ORDER BY pickup_date)"""

HOURLY_DEMAND_SPIKES = f"""
WITH hours AS (
    SELECT zone_id, date_trunc('hour', {PICKUP}) AS hour_start, count(*) AS trips
    FROM {TRIPS} GROUP BY 1, 2),
compared AS (
    SELECT *, sum(trips) OVER (PARTITION BY zone_id, hour(hour_start)) - trips AS elsewhere,
        count(DISTINCT hour_start::DATE) OVER () - 1 AS other_days
    FROM hours)
SELECT zone_id AS pulocationid, hour_start, trips, elsewhere / other_days AS usual_trips
FROM compared WHERE trips >= 5 AND trips * other_days > 5 * elsewhere"""

WEATHER_IMPACT_BY_BOROUGH = f"""
WITH banded AS (
    SELECT borough, pickup_date,
        CASE WHEN precipitation >= 10 THEN 'heavy' WHEN precipitation > 0 THEN 'light'
             WHEN precipitation <= 0 THEN 'dry' ELSE 'unknown' END AS rain_band
    FROM {_WITH_BOROUGH} LEFT JOIN {WEATHER_BY_DAY} USING (pickup_date)),
bands AS (SELECT rain_band, count(DISTINCT pickup_date) AS day_count FROM banded GROUP BY 1),
demand AS (
    SELECT borough, rain_band, day_count, count(*) AS trips, count(*) / day_count AS trips_per_day
    FROM banded JOIN bands USING (rain_band) GROUP BY 1, 2, 3)
SELECT demand.*, demand.trips_per_day / dry.trips_per_day AS demand_vs_dry
FROM demand LEFT JOIN demand dry
    ON dry.borough IS NOT DISTINCT FROM demand.borough AND dry.rain_band = 'dry'"""

ZONE_WEATHER_CORRELATION = f"""
SELECT pulocationid, metric, count(value) AS day_count,
    if(count(value) >= 3 AND isfinite(corr(trips, value)), corr(trips, value), NULL) AS correlation
FROM (FROM {_DENSE_DAILY_COUNTS} LEFT JOIN {WEATHER_BY_DAY} USING (pickup_date)
      QUALIFY sum(trips) OVER (PARTITION BY pickup_date) > 0)
UNPIVOT INCLUDE NULLS (value FOR metric IN ({METRIC_LIST}))
GROUP BY 1, 2"""

ZONE_HOURLY_NET_FLOW = f"""
WITH ends AS (
    SELECT unnest([pulocationid, dolocationid]) AS locationid, unnest([-1, 1]) AS gain,
        date_trunc('hour', unnest([{PICKUP}, {DROPOFF}])) AS hour_start
    FROM {TRIPS} WHERE {HAS_ROUTE} AND {VALID_DURATION})
SELECT locationid, hour_start, count(*) FILTER (gain < 0) AS pickups,
    count(*) FILTER (gain > 0) AS dropoffs,
    (sum(sum(gain)) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS running_net
FROM ends GROUP BY 1, 2"""

PEAK_CONCURRENT_TRIPS = f"""
WITH pieces AS (
    SELECT day::DATE AS calendar_date, greatest({PICKUP}, day) AS since,
        least({DROPOFF}, day + INTERVAL 1 DAY) AS until
    FROM (SELECT *, unnest([pickup_date, pickup_date + 1])::TIMESTAMP AS day FROM {TRIPS})
    WHERE {VALID_DURATION} AND {DROPOFF} > day),
levels AS (
    SELECT calendar_date, instant,
        sum(sum(change)) OVER (PARTITION BY calendar_date ORDER BY instant) AS under_way
    FROM (SELECT *, unnest([since, until]) AS instant, unnest([1, -1]) AS change FROM pieces)
    GROUP BY 1, 2)
SELECT calendar_date, max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at,
    (SELECT sum(epoch_us(until) - epoch_us(since)) / 3600e6 FROM pieces
     WHERE pieces.calendar_date = levels.calendar_date) AS occupied_hours
FROM levels GROUP BY 1"""

WAIT_TO_NEXT_PICKUP = f"""
WITH starts AS (
    SELECT pulocationid AS zone, {PICKUP} AS start, min(record_id) AS id
    FROM {TRIPS} GROUP BY 1, 2),
matched AS (
    SELECT record_id, dolocationid, id, (epoch_us(start) - epoch_us({DROPOFF})) / 1e6 AS wait
    FROM (FROM {TRIPS} WHERE dolocationid IS NOT NULL AND {DROPOFF} >= {PICKUP})
    ASOF LEFT JOIN starts ON zone = dolocationid AND {DROPOFF} < start)
SELECT record_id, dolocationid, if(wait <= 3600, id, NULL) AS next_record_id,
    if(wait <= 3600, wait, NULL) AS wait_seconds
FROM matched"""

SHAREABLE_TRIPS = f"""
SELECT pickup_date, pulocationid, count(*) AS trips, count(*) FILTER (partners > 0) AS shareable,
    sum(partners)::BIGINT AS partner_links
FROM (
    SELECT *, count(*) OVER (PARTITION BY pulocationid, dolocationid ORDER BY {PICKUP}
        RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 5 MINUTE FOLLOWING) - 1 AS partners
    FROM {TRIPS} WHERE {HAS_ROUTE})
GROUP BY 1, 2"""

CHAIN_TRIPS_INTO_SHIFTS = f"""
WITH RECURSIVE trips AS MATERIALIZED (
    FROM {TRIPS} WHERE vendorid IS NOT NULL AND {HAS_ROUTE} AND {VALID_DURATION}),
starts AS (
    SELECT vendorid AS vendor, pulocationid AS zone, {PICKUP} AS start, min(record_id) AS successor
    FROM trips GROUP BY 1, 2, 3),
links AS MATERIALIZED (
    SELECT record_id AS predecessor, successor
    FROM trips ASOF JOIN starts ON vendor = vendorid AND zone = dolocationid AND {DROPOFF} < start
    WHERE start <= {DROPOFF} + INTERVAL 30 MINUTE
    QUALIFY row_number() OVER (PARTITION BY successor ORDER BY {DROPOFF} DESC, record_id) = 1),
chains AS (
    SELECT record_id, record_id AS chain_id, 1::BIGINT AS chain_position
    FROM trips ANTI JOIN links ON successor = record_id
    UNION ALL
    SELECT successor, chain_id, chain_position + 1
    FROM chains JOIN links ON predecessor = record_id)
SELECT *, count(*) OVER (PARTITION BY chain_id) AS chain_length FROM chains"""

ROUTE_DURATION_PERCENTILES = f"""
SELECT pulocationid, dolocationid, count(*) AS trips,
    quantile_cont({SECONDS}, 0.5) AS median_seconds, quantile_cont({SECONDS}, 0.9) AS p90_seconds
FROM {TRIPS} WHERE {HAS_ROUTE} AND {VALID_DURATION} GROUP BY 1, 2"""

FREQUENT_ROUTES = f"""
SELECT pulocationid, dolocationid, count(*) AS estimated_trips,
    (sum(count(*)) OVER ())::BIGINT AS all_trips
FROM {TRIPS} WHERE {HAS_ROUTE} GROUP BY 1, 2 QUALIFY 500 * estimated_trips >= all_trips"""
