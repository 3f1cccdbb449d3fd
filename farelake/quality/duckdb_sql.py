"""DuckDB reference queries that compute the expected audit results from the source tables."""

from farelake.sources.duckdb_sql import (
    ALL_MONTH_RECORDS,
    SUCCESSFUL_RESPONSES,
    ANY_MALFORMED,
    CSV_FIELDS,
    CSV_TRIPS,
    DROPOFF,
    FLAG,
    VALID_DISTANCE,
    VALID_DURATION,
    HAS_ROUTE,
    IN_MONTH,
    LATEST_CHANGES,
    NULL_MARKERS,
    METRIC_LIST,
    PICKUP,
    TRIP_LIST,
    TRIPS,
    WEATHER,
    conformed,
    explode_entries,
    is_malformed,
    is_number,
    is_time,
    validate_payloads,
)

QUARANTINE_MALFORMED_CSV = " UNION ALL ".join(
    f"""SELECT record_id, '{field}' AS column_name, {field} AS raw_value
    FROM trip_csv_rows WHERE {is_malformed(field)}""" for field in CSV_FIELDS
)

_VALUE_CLASSES = " UNION ALL ".join(
    f"""SELECT '{field}' AS column_name, count(*) AS records,
        count(*) FILTER ({field} IS NULL OR {field} IN {NULL_MARKERS}) AS missing_values,
        count(*) FILTER ({is_number(field)} AND {field} NOT LIKE '%.%') AS whole_values,
        count(*) FILTER ({is_number(field)} AND {field} LIKE '%.%') AS decimal_values,
        count(*) FILTER ({is_time(field)}) AS time_values
    FROM trip_csv_rows""" for field in CSV_FIELDS
)

DETECT_CSV_TYPES = f"""
SELECT column_name,
    CASE WHEN column_name = '{FLAG}' OR missing_values = records THEN 'string'
         WHEN missing_values + whole_values = records THEN 'bigint'
         WHEN missing_values + whole_values + decimal_values = records THEN 'double'
         WHEN missing_values + time_values = records THEN 'timestamp_ntz'
         ELSE 'string' END AS detected_type,
    missing_values, whole_values, decimal_values, time_values,
    records - missing_values - whole_values - decimal_values - time_values AS text_values
FROM ({_VALUE_CLASSES})"""

SOURCE_ROW_COUNTS = f"""
SELECT source_table, source_month, count(*) AS rows_read,
    count(*) FILTER (bad) AS malformed,
    count(*) FILTER (NOT bad AND {PICKUP} IS NULL) AS null_pickup,
    count(*) FILTER (NOT bad AND NOT ({IN_MONTH})) AS outside_month,
    count(*) FILTER (NOT bad AND {IN_MONTH}) AS kept
FROM (
    SELECT 'trip_csv_rows' AS source_table, source_month, {ANY_MALFORMED} AS bad,
        try_cast({PICKUP} AS TIMESTAMP) AS {PICKUP}
    FROM trip_csv_rows
    UNION ALL SELECT 'trip_records', source_month, false, {PICKUP} FROM trip_records)
GROUP BY 1, 2"""

VALIDATE_WEATHER_RESPONSES = f"""
SELECT response_id, verdict,
    if(verdict = 'valid', len(arrays[1]), NULL)::INT AS entries,
    if(verdict = 'valid', len([1 FOR v IN flatten(arrays[2:]) IF (v ->> '$') IS NULL]), NULL)::INT
        AS null_values
FROM (SELECT * REPLACE (if(http_status = 200, verdict, 'http_error') AS verdict)
      FROM {validate_payloads("weather_responses")})"""

PROFILE_TRIP_COLUMNS = " UNION ALL ".join(
    f"""SELECT source_month, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count({column}) - count(v) AS non_finite_count,
        count(*) FILTER (v = 0) AS zero_count, count(*) FILTER (v < 0) AS negative_count,
        count(DISTINCT v) AS distinct_count,
        min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value, avg(v) AS mean_value
    FROM (SELECT *, if(isfinite({column}), {column}, NULL) AS v FROM trip_records) GROUP BY 1"""
    for column in (*CSV_FIELDS, "airport_fee")
    if column not in (PICKUP, DROPOFF, FLAG)
)

MONTHLY_DISTRIBUTION_DRIFT = f"""
WITH shares AS (
    SELECT (source_month || '-01')::DATE AS month, column_name, value,
        count(*) / sum(count(*)) OVER (PARTITION BY source_month, column_name) AS share
    FROM {conformed(ALL_MONTH_RECORDS)}
    UNPIVOT (value FOR column_name IN (vendorid, pulocationid, payment_type, passenger_count))
    GROUP BY source_month, column_name, value),
earlier AS (
    SELECT (month + INTERVAL 1 MONTH)::DATE AS month, column_name, value, share AS old FROM shares)
SELECT strftime(month, '%Y-%m') AS source_month, column_name,
    sum(abs(coalesce(share, 0) - coalesce(old, 0))) / 2 AS distance,
    count(*) - count(old) AS new_values, count(*) - count(share) AS lost_values
FROM shares FULL JOIN earlier USING (month, column_name, value)
GROUP BY 1, 2 HAVING count(share) > 0 AND count(old) > 0"""

LATE_ARRIVAL_PROFILE = f"""
SELECT source_month, coalesce(vendorid, 0) AS vendorid, count(*) AS trips,
    count(*) FILTER (late > 3600) AS over_hour, count(*) FILTER (late > 86400) AS over_day,
    count(*) FILTER (late > 604800) AS over_week, max(late) AS max_late_seconds
FROM (
    SELECT *, (epoch_us(max({PICKUP}) OVER (PARTITION BY source_month ORDER BY record_id))
        - epoch_us({PICKUP})) / 1e6 AS late
    FROM {TRIPS})
GROUP BY 1, 2"""

DEDUPLICATE_TRIPS = f"""
SELECT *, count(*) OVER same AS copies FROM trip_records
WINDOW same AS (PARTITION BY {TRIP_LIST}) QUALIFY record_id = min(record_id) OVER same"""

FLAG_IMPLAUSIBLE_TRIPS = " UNION ALL ".join(
    f"SELECT record_id, '{rule}' AS rule_name FROM trip_records WHERE ({condition}) IS NOT TRUE"
    for rule, condition in {
        "outside_month": IN_MONTH,
        "bad_duration": VALID_DURATION,
        "bad_distance": VALID_DISTANCE,
        "bad_total": "isfinite(total_amount) AND total_amount >= 0",
        "bad_passengers": """passenger_count IS NULL OR isnan(passenger_count)
            OR passenger_count IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)""",
    }.items()
)

RECONCILE_FARE_TOTALS = """
SELECT record_id, vendorid, total_amount, round(summed, 2) AS charges,
    round(total_amount - summed, 2) AS difference
FROM (
    SELECT *, coalesce(list_sum([charge FOR charge IN [fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee]
        IF isfinite(charge)]), 0) AS summed
    FROM trip_records)
WHERE isfinite(total_amount) AND abs(total_amount - summed) > 0.005"""

MATCH_FARE_REVERSALS = f"""
WITH ranked AS (
    SELECT record_id, total_amount, dense_rank() OVER (
        ORDER BY vendorid, {PICKUP}, {DROPOFF}, pulocationid, dolocationid) AS trip
    FROM trip_records WHERE isfinite(total_amount)),
queued AS (
    SELECT *, row_number() OVER (PARTITION BY trip, total_amount ORDER BY record_id) AS k
    FROM ranked)
SELECT reversal.record_id, reversal.total_amount, original.record_id AS original_record_id
FROM queued reversal LEFT JOIN queued original ON original.trip = reversal.trip
    AND original.k = reversal.k AND original.total_amount = -reversal.total_amount
WHERE reversal.total_amount < 0"""

ROUTE_FARE_OUTLIERS = f"""
WITH fares AS (FROM {TRIPS} WHERE {HAS_ROUTE} AND isfinite(fare_amount) AND fare_amount > 0),
quartiles AS (
    SELECT pulocationid, dolocationid,
        list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1,
        list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS q3
    FROM fares GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT record_id, pulocationid, dolocationid, fare_amount, q1, q3
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE fare_amount > q3 + 3 * greatest(q3 - q1, 1) OR fare_amount < q1 - 3 * greatest(q3 - q1, 1)"""

UNMATCHED_LOCATION_IDS = f"""
SELECT trip_end, locationid, count(*) AS trips,
    min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM (SELECT 'pickup' AS trip_end, zone_id AS locationid, pickup_date FROM {TRIPS}
      UNION ALL SELECT 'dropoff', dolocationid, pickup_date FROM {TRIPS})
ANTI JOIN zone_lookup USING (locationid) GROUP BY 1, 2"""

AUDIT_VIEW_FANOUT = f"""
WITH weather AS {WEATHER},
factors AS (
    SELECT record_id, pickup_date, count(*) AS factor FROM {TRIPS}
    LEFT JOIN zone_lookup origin ON origin.locationid = zone_id
    LEFT JOIN zone_lookup destination ON destination.locationid = dolocationid
    LEFT JOIN weather ON date = pickup_date GROUP BY 1, 2)
SELECT pickup_date, count(*) AS trips,
    (SELECT count(*) FROM weather WHERE date = pickup_date) AS weather_entries,
    sum(factor)::BIGINT AS view_rows, count(*) FILTER (factor > 1) AS multiplied_trips
FROM factors GROUP BY 1"""

COMPARE_CLEANING_RULES = f"""
SELECT coalesce(pulocationid, 0) AS pulocationid,
    count(*) FILTER (by_month AND by_borough) AS kept_by_both,
    count(*) FILTER (by_month AND NOT by_borough) AS month_only,
    count(*) FILTER (NOT by_month AND by_borough) AS borough_only,
    count(*) FILTER (NOT by_month AND NOT by_borough) AS kept_by_neither
FROM (
    SELECT pulocationid, ({IN_MONTH}) IS TRUE AS by_month,
        EXISTS (FROM zone_lookup WHERE locationid = pulocationid
            AND borough NOT IN ('', 'N/A', 'Unknown', 'EWR')) AS by_borough
    FROM {CSV_TRIPS})
GROUP BY 1"""

RECONCILE_WAREHOUSE_LAYERS = f"""
SELECT {PICKUP}::DATE AS pickup_date, count(*) AS processed_trips, count(*) AS stored_trips,
    true AS identical
FROM {ALL_MONTH_RECORDS} WHERE source_month IN ('2021-01', '2021-02', '2021-03') GROUP BY 1"""

CORRECTED_COLUMNS = " UNION ALL ".join(
    f"""SELECT coalesce(sent.vendorid, 0) AS vendorid, '{column}' AS column_name,
        count(*) AS changed, count(*) - count(sent.{column}) AS filled_in
    FROM trip_records sent JOIN {LATEST_CHANGES} fixed USING (record_id)
    WHERE NOT withdrawn AND sent.{column} IS DISTINCT FROM fixed.{column} GROUP BY 1"""
    for column in (*CSV_FIELDS, "airport_fee")
)

WEATHER_REVISIONS = f"""
SELECT latitude, longitude, date, metric, count(*) AS answers,
    min(value) AS lowest, max(value) AS highest
FROM {explode_entries(SUCCESSFUL_RESPONSES)} UNPIVOT (value FOR metric IN ({METRIC_LIST}))
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT value) > 1"""
