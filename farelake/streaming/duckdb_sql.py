"""DuckDB reference queries over the source tables for the streaming jobs' final output."""

from farelake.sources.duckdb_sql import (
    LATEST_CHANGES,
    METRIC_LIST,
    PICKUP,
    REVENUE,
    STORED_TRIPS,
    TRIP_LIST,
    TRIPS,
    WEATHER,
    ZONES,
)

STREAM_TRIP_INGEST = f"""
SELECT record_id, {PICKUP}::DATE AS pickup_date, {TRIP_LIST} FROM {STORED_TRIPS}"""

STREAM_BOROUGH_DASHBOARD = f"""
SELECT date_trunc('hour', {PICKUP}) AS hour_start, borough, count(*) AS trips, {REVENUE}
FROM {TRIPS} LEFT JOIN {ZONES} ON locationid = zone_id GROUP BY 1, 2"""

STREAM_SLIDING_ZONE_DEMAND = f"""
SELECT zone_id AS pulocationid, window_start, count(*) AS trips
FROM (SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, {PICKUP})
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM {TRIPS})
GROUP BY 1, 2"""

STREAM_ZONE_BUSY_SPELLS = f"""
WITH gaps AS (
    SELECT zone_id, {PICKUP} AS pickup,
        {PICKUP} > lag({PICKUP}) OVER (PARTITION BY zone_id ORDER BY {PICKUP}) + INTERVAL 15 MINUTE
            AS opens
    FROM {TRIPS}),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY zone_id ORDER BY pickup) AS spell
    FROM gaps)
SELECT zone_id AS pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
    count(*) AS trips
FROM numbered GROUP BY zone_id, spell"""

STREAM_DROP_REPEATS = f"SELECT DISTINCT {TRIP_LIST} FROM {TRIPS}"

STREAM_LATEST_CORRECTIONS = (
    f"SELECT record_id, * EXCLUDE (record_id) FROM {LATEST_CHANGES}"
)

STREAM_JOIN_WEATHER = f"""
SELECT record_id, pickup_date, doc_id, {METRIC_LIST}
FROM {TRIPS} LEFT JOIN {WEATHER} ON date = pickup_date"""
