"""DuckDB reference queries that reproduce the batch job outputs from the source tables."""

from farelake.sources.duckdb_sql import (
    ALL_MONTH_RECORDS,
    SUCCESSFUL_RESPONSES,
    CODES,
    CSV_LIST,
    CSV_TRIPS,
    DATABASE_TRIPS,
    DROPOFF,
    FLAG,
    IN_MONTH,
    LATEST_CHANGES,
    METRIC_LIST,
    PICKUP,
    REVENUE,
    STORED_TRIPS,
    TRIP_LIST,
    TRIPS,
    WEATHER,
    ZONES,
    conformed,
    explode_entries,
    validate_payloads,
    typed_csv,
)


def _enriched(trips: str, weather: str) -> str:
    return f"""
    SELECT record_id, {TRIP_LIST}, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
        {METRIC_LIST}
    FROM (SELECT *, {PICKUP}::DATE AS day FROM {trips})
    LEFT JOIN {ZONES} origin(pulocationid, pickup_borough, pickup_zone) USING (pulocationid)
    LEFT JOIN {ZONES} destination(dolocationid, dropoff_borough, dropoff_zone) USING (dolocationid)
    LEFT JOIN (SELECT date::DATE AS day, {METRIC_LIST} FROM {weather}) USING (day)"""


def _repeat_per_load(relation: str, months: list[str]) -> str:
    """Build a subquery that repeats each row once per load of its source month."""
    return f"(FROM {relation} JOIN unnest({months}) loads(source_month) USING (source_month))"


def _warehouse_view(months: list[str]) -> str:
    return _enriched(
        _repeat_per_load(conformed(ALL_MONTH_RECORDS), months),
        _repeat_per_load(WEATHER, months),
    )


_INITIAL_MONTHS = ["2021-01", "2021-02"]

WAREHOUSE_FULL_REFRESH = _warehouse_view(_INITIAL_MONTHS)

WAREHOUSE_MONTHLY_APPEND = _warehouse_view([*_INITIAL_MONTHS, "2021-03"])

APPEND_AND_RESET_CYCLE = f"""
WITH trips AS MATERIALIZED {conformed(ALL_MONTH_RECORDS)}, weather AS MATERIALIZED {WEATHER}
""" + " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, count(*) AS trip_rows,
        count(DISTINCT {PICKUP}::DATE) AS trip_days,
        (SELECT count(*) FROM {_repeat_per_load("weather", months)}) AS weather_rows,
        (SELECT count(*) FROM zone_lookup) AS zone_rows,
        (SELECT count(*)
         FROM ({_enriched(_repeat_per_load("trips", months), _repeat_per_load("weather", months))})) AS view_rows
    FROM {_repeat_per_load("trips", months)}"""
    for run_no, months in enumerate(
        (_INITIAL_MONTHS + ["2021-03"] * num_appends for num_appends in (0, 1, 2, 0)), 1
    )
)

ELT_BOROUGH_TABLE = f"""
SELECT record_id, {CSV_LIST}, borough, nullif(zone_name, '') AS zone
FROM {typed_csv()} JOIN zone_lookup ON locationid = pulocationid
WHERE borough NOT IN ('', 'N/A', 'Unknown', 'EWR')"""

CSV_TO_DATABASE_LOAD = f"""
SELECT row_number() OVER (ORDER BY record_id) - 1 AS index, record_id, {CSV_LIST}
FROM {DATABASE_TRIPS}"""

PREVIEW_FIRST_ROWS = f"""
SELECT (row_number() OVER (ORDER BY record_id) - 1)::INT AS row_no, record_id, {CSV_LIST}
FROM {typed_csv()} ORDER BY record_id LIMIT 100"""

CSV_BY_CHUNK = """
SELECT index // 100000 AS chunk_no, index, record_id
FROM (SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS index FROM trip_csv_rows)"""

SPLIT_CSV_INTO_CHUNKS = f"""
SELECT chunk_no, count(*) AS row_count, min(index) AS first_index,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM ({CSV_BY_CHUNK}) GROUP BY 1"""

INGEST_CSV_MONTH = (
    f"SELECT record_id, {CSV_LIST} FROM {conformed(CSV_TRIPS)} WHERE {IN_MONTH}"
)

INGEST_PARQUET_MONTHS = f"SELECT * FROM {STORED_TRIPS}"

INGEST_ZONE_LOOKUP = f"SELECT * FROM {ZONES}"

INGEST_WEATHER_DOCUMENTS = (
    f"SELECT doc_id, entry_no, date, {METRIC_LIST} FROM {WEATHER}"
)

_FIRST_VALID_RESPONSES = f"""(
    SELECT request_id, response_id, payload FROM {validate_payloads(SUCCESSFUL_RESPONSES)} WHERE verdict = 'valid'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) = 1)"""

FETCH_WEATHER_WINDOWS = f"""
SELECT request_id, entry_no, response_id, date, {METRIC_LIST} FROM {explode_entries(_FIRST_VALID_RESPONSES)}"""

UPSERT_WEATHER_DAYS = f"""
SELECT latitude, longitude, date, response_id, {METRIC_LIST} FROM {explode_entries(SUCCESSFUL_RESPONSES)}
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, date
    ORDER BY fetched_at DESC, response_id DESC, entry_no DESC) = 1"""

PLAN_WEATHER_REFETCH = f"""
WITH wanted AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS date
    FROM weather_requests),
covered AS (
    FROM {explode_entries(SUCCESSFUL_RESPONSES)}
    WHERE temp_max + temp_min + precipitation + wind_speed_max IS NOT NULL),
uncovered AS (
    SELECT request_id, date::DATE AS day,
        date::DATE - (row_number() OVER (PARTITION BY request_id ORDER BY date))::INT AS run
    FROM wanted ANTI JOIN covered USING (latitude, longitude, date))
SELECT request_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM uncovered GROUP BY request_id, run"""

ARCHIVE_RAW_FILES = """
SELECT file_name, file_id, octet_length(file_bytes) AS byte_length, sha256(file_bytes) AS sha256,
    count(*) OVER (PARTITION BY file_name) AS deliveries
FROM trip_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1"""

APPEND_ADDING_COLUMNS = f"""
SELECT 'csv' AS source_format, record_id, passenger_count, total_amount, NULL AS airport_fee
FROM {conformed(CSV_TRIPS)} WHERE {IN_MONTH}
UNION ALL
SELECT 'parquet', record_id, passenger_count, total_amount, airport_fee FROM {STORED_TRIPS}"""

BACKFILL_OUT_OF_MONTH_TRIPS = f"""
SELECT record_id, source_month, {PICKUP}::DATE AS pickup_date, total_amount,
    NOT ({IN_MONTH}) AS backfilled
FROM trip_records WHERE strftime({PICKUP}, '%Y-%m') IN (SELECT source_month FROM trip_records)"""

_CORRECTED = f"""(
    FROM trip_records ANTI JOIN trip_corrections USING (record_id)
    UNION ALL BY NAME FROM {LATEST_CHANGES} WHERE NOT withdrawn)"""

MERGE_TRIP_CORRECTIONS = f"""
SELECT record_id, change_id, source_month, {TRIP_LIST}
FROM {conformed(_CORRECTED)} WHERE {IN_MONTH}"""

MAINTAIN_DAILY_SUMMARY = f"""
SELECT {PICKUP}::DATE AS pickup_date, pulocationid, count(*) AS trips, {REVENUE}
FROM ({MERGE_TRIP_CORRECTIONS}) GROUP BY 1, 2"""

TRIPS_ENRICHED_VIEW = _enriched(STORED_TRIPS, WEATHER)

READ_PICKUP_RANGE = f"""
SELECT record_id, {TRIP_LIST} FROM {STORED_TRIPS}
WHERE {PICKUP} >= '2021-02-26 18:00:00' AND {PICKUP} < '2021-03-15 06:00:00'"""

READ_BY_CLUSTER_KEYS = f"""
SELECT record_id, {TRIP_LIST} FROM {STORED_TRIPS}
WHERE payment_type = 1 AND passenger_count >= 2
    AND pulocationid IN (SELECT locationid FROM zone_lookup WHERE service_zone = 'Airport')"""

CSV_WITH_DETECTED_TYPES = f"""
SELECT record_id, {CSV_LIST} FROM {typed_csv(doubles=CODES)}"""

CSV_WITH_DECLARED_TYPES = f"SELECT record_id, {CSV_LIST} FROM {DATABASE_TRIPS}"

PARQUET_RECORDS = "SELECT * FROM trip_records"

RESPONSE_ARRAYS = f"""
SELECT response_id, [d ->> '$' FOR d IN arrays[1]] AS dates,
    arrays[2]::DOUBLE[] AS temp_max, arrays[3]::DOUBLE[] AS temp_min,
    arrays[4]::DOUBLE[] AS precipitation, arrays[5]::DOUBLE[] AS wind_speed_max
FROM {validate_payloads("weather_responses")} WHERE verdict = 'valid'"""

RESPONSE_ENTRIES = f"""
SELECT response_id, entry_no, date, {METRIC_LIST} FROM {explode_entries("weather_responses")}"""

REQUEST_OUTCOMES = f"""
SELECT request_id,
    concat('latitude=', latitude, '&longitude=', longitude,
        '&start_date=', start_date, '&end_date=', end_date,
        '&daily=temperature_2m_max,temperature_2m_min,precipitation_sum,windspeed_10m_max',
        '&timezone=', url_encode(time_zone)) AS query,
    response_id
FROM weather_requests LEFT JOIN {_FIRST_VALID_RESPONSES} USING (request_id)"""

TRIPS_PER_PARTITION = f"""
SELECT 'pickup_date=' || pickup_date AS folder, count(*) AS trips,
    min({PICKUP}) AS first_pickup, max({PICKUP}) AS last_pickup
FROM {TRIPS} GROUP BY 1"""

CLUSTERING_CHECK = f"""
SELECT pickup_date, count(*) AS trips, 0::BIGINT AS out_of_order, 0::BIGINT AS overlapping_files
FROM {TRIPS} GROUP BY 1"""

CONFORMED_RECORDS = f"SELECT * FROM {conformed('trip_records')}"

RECORDS_IN_WINDOW = f"""
SELECT * FROM trip_records WHERE strftime({PICKUP}, '%Y-%m') IN ('2021-02', '2021-03')"""

RECORDS_WITH_PICKUP_ZONE = """
SELECT trip_records.*, borough, zone_name AS zone
FROM trip_records LEFT JOIN zone_lookup ON locationid = pulocationid"""

RECORDS_WITH_SERVICE_ZONE = f"""
SELECT trip_records.*, service_zone AS pickup_service_zone
FROM trip_records LEFT JOIN {ZONES} ON locationid = pulocationid"""

RECORDS_WITH_ANY_BOROUGH = f"{RECORDS_WITH_PICKUP_ZONE} WHERE borough IS NOT NULL"

RECORDS_IN_CITY = (
    f"{RECORDS_WITH_PICKUP_ZONE} WHERE borough NOT IN ('N/A', 'Unknown', 'EWR')"
)

RECORDS_WITH_BOTH_ZONES = f"""
SELECT trip_records.*, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
FROM trip_records
LEFT JOIN {ZONES} origin(id, pickup_borough, pickup_zone) ON origin.id = pulocationid
LEFT JOIN {ZONES} destination(id, dropoff_borough, dropoff_zone) ON destination.id = dolocationid"""

RECORDS_WITH_WEATHER = f"""
SELECT trip_records.*, {METRIC_LIST}
FROM trip_records LEFT JOIN {WEATHER} ON date = {PICKUP}::DATE"""

NUMBERED_RECORDS = """
SELECT row_number() OVER (ORDER BY record_id) - 1 AS index, * FROM trip_records"""

UNION_ALL_COLUMNS = f"SELECT * FROM {CSV_TRIPS} UNION ALL BY NAME FROM trip_records"

UNION_COMMON_COLUMNS = f"SELECT * EXCLUDE (airport_fee) FROM ({UNION_ALL_COLUMNS})"

PARSED_TIMES = f"SELECT record_id, {PICKUP}, {DROPOFF} FROM {CSV_TRIPS}"

FILLED_KEYS = f"""
SELECT record_id, vendorid, pulocationid, payment_type, passenger_count
FROM ({CONFORMED_RECORDS})"""

INTEGER_CODES = """
SELECT record_id, try_cast(trunc(passenger_count) AS BIGINT) AS passenger_count,
    try_cast(trunc(ratecodeid) AS BIGINT) AS ratecodeid
FROM trip_records"""

FLAG_VALUE_COUNTS = f"SELECT {FLAG}, count(*) AS records FROM trip_records GROUP BY 1"

PICKUP_DATES = f"SELECT record_id, {PICKUP}::DATE AS pickup_date FROM trip_records"
