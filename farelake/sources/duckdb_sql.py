"""DuckDB subqueries that clean the source tables.

Each package's `duckdb_sql` module defines the expected output of its jobs in plain SQL over the
source tables, and the tests compare the two. These reference queries share no code with the jobs,
so a bug in one is not masked by the same bug in the other.
"""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
FLAG = "store_and_fwd_flag"
CODES = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "payment_type",
)
CSV_FIELDS = (
    f"""vendorid {PICKUP} {DROPOFF} passenger_count trip_distance ratecodeid {FLAG}
    pulocationid dolocationid payment_type fare_amount extra mta_tax tip_amount tolls_amount
    improvement_surcharge total_amount congestion_surcharge""".split()
)
CSV_LIST = ", ".join(CSV_FIELDS)
TRIP_LIST = f"{CSV_LIST}, airport_fee"
METRIC_LIST = "temp_max, temp_min, precipitation, wind_speed_max"

NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""
IN_MONTH = f"strftime({PICKUP}, '%Y-%m') = source_month"
SECONDS = f"((epoch_us({DROPOFF}) - epoch_us({PICKUP})) / 1e6)"
REVENUE = "round(coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0), 2) AS revenue"
HAS_ROUTE = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
VALID_DURATION = f"{SECONDS} > 0 AND {SECONDS} <= 21600"
VALID_DISTANCE = "trip_distance > 0 AND trip_distance <= 200"


def is_number(field: str) -> str:
    """Build a predicate that checks whether the field is a plain decimal number."""
    return rf"regexp_full_match({field}, '[+-]?([0-9]{{1,15}}(\.[0-9]*)?|\.[0-9]+)')"


def is_time(field: str) -> str:
    """Build a predicate that checks whether the field round-trips exactly as a timestamp."""
    formatted = f"strftime(try_cast({field} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')"
    return f"((length({field}) = 19 AND {field} >= '0001' AND {formatted} = {field}) IS TRUE)"


def is_malformed(field: str) -> str:
    """Build a predicate for a CSV field that is present but invalid for its column type."""
    if field == FLAG:
        return "false"
    is_valid = is_time(field) if field in (PICKUP, DROPOFF) else is_number(field)
    return f"({field} IS NOT NULL AND {field} NOT IN {NULL_MARKERS} AND NOT {is_valid})"


ANY_MALFORMED = f"({' OR '.join(map(is_malformed, CSV_FIELDS))})"


def typed_csv(doubles: tuple[str, ...] = (), where: str = "true") -> str:
    """Select and cast well-formed CSV records. Codes are bigint unless listed in `doubles`."""
    select_exprs = []
    for field in CSV_FIELDS:
        expr = f"CASE WHEN {field} NOT IN {NULL_MARKERS} THEN {field} END"
        if field in (PICKUP, DROPOFF):
            expr = f"try_cast({expr} AS TIMESTAMP)"
        elif field in CODES and field not in doubles:
            expr = f"try_cast(trunc(try_cast({expr} AS DOUBLE)) AS BIGINT)"
        elif field != FLAG:
            expr = f"try_cast({expr} AS DOUBLE)"
        select_exprs.append(f"{expr} AS {field}")
    return f"""(SELECT record_id, source_month, {", ".join(select_exprs)}
        FROM (FROM trip_csv_rows WHERE NOT {ANY_MALFORMED} AND {where}))"""


def conformed(trips: str) -> str:
    """Select trips, replacing nulls in the four clustering keys with 0."""
    return f"""(SELECT * REPLACE (
        coalesce(vendorid, 0) AS vendorid,
        coalesce(pulocationid, 0) AS pulocationid,
        coalesce(payment_type, 0) AS payment_type,
        coalesce(try_cast(trunc(passenger_count) AS BIGINT), 0) AS passenger_count) FROM {trips})"""


CSV_TRIPS = typed_csv(doubles=("passenger_count", "ratecodeid"))
DATABASE_TRIPS = typed_csv(
    where=" AND ".join(
        rf"NOT regexp_full_match(coalesce({code}, ''), '.*\.[0-9]*[1-9][0-9]*')"
        for code in CODES
    )
)
MONTH_RECORDS = f"(FROM trip_records WHERE {IN_MONTH})"
STORED_TRIPS = conformed(MONTH_RECORDS)
ALL_MONTH_RECORDS = (
    f"(FROM {MONTH_RECORDS} UNION ALL BY NAME FROM {CSV_TRIPS} WHERE {IN_MONTH})"
)

# In-month trips with the derived columns that most reports group by.
TRIPS = f"""(SELECT *, {PICKUP}::DATE AS pickup_date, coalesce(pulocationid, 0) AS zone_id
    FROM {MONTH_RECORDS})"""

ZONES = f"""(SELECT locationid,
    CASE WHEN borough NOT IN {NULL_MARKERS} THEN borough END AS borough,
    CASE WHEN zone_name NOT IN {NULL_MARKERS} THEN zone_name END AS zone_name,
    CASE WHEN service_zone NOT IN {NULL_MARKERS} THEN service_zone END AS service_zone
    FROM zone_lookup)"""

LATEST_CHANGES = """(FROM trip_corrections QUALIFY
    row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


def validate_payloads(documents: str) -> str:
    """Validate weather payloads, adding `verdict` and five `arrays` of JSON values, dates first."""
    return f"""(
    WITH parsed AS (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM {documents}),
    picked AS (
        SELECT *, json_extract(doc, ['$.daily.time', '$.daily.temperature_2m_max',
            '$.daily.temperature_2m_min', '$.daily.precipitation_sum',
            '$.daily.windspeed_10m_max']) AS members FROM parsed),
    listed AS (SELECT *, [json_extract(m, '$[*]') FOR m IN members] AS arrays FROM picked)
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(doc, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
        WHEN len([m FOR m IN members IF json_type(m) = 'ARRAY']) < 5 THEN 'missing_array'
        WHEN list_unique([len(a) FOR a IN arrays]) > 1 THEN 'ragged'
        WHEN len([d FOR d IN arrays[1] IF (length(d ->> '$') = 10
                AND try_cast(d ->> '$' AS DATE)::VARCHAR = (d ->> '$')) IS NOT TRUE]) > 0
          OR len([v FOR v IN flatten(arrays[2:])
                IF json_type(v) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) > 0
            THEN 'bad_value'
        ELSE 'valid' END AS verdict
    FROM listed)"""


def explode_entries(documents: str) -> str:
    """Explode valid payloads into one row per daily entry, keeping all document columns."""
    metrics = ", ".join(
        f"(arrays[{index}][entry_no + 1] ->> '$')::DOUBLE AS {metric}"
        for index, metric in enumerate(METRIC_LIST.split(", "), start=2)
    )
    return f"""(SELECT *, try_cast(arrays[1][entry_no + 1] ->> '$' AS TIMESTAMP) AS date, {metrics}
        FROM (SELECT *, unnest(range(len(arrays[1])))::INT AS entry_no
              FROM {validate_payloads(documents)} WHERE verdict = 'valid'))"""


WEATHER = explode_entries("weather_docs")
SUCCESSFUL_RESPONSES = """(FROM weather_responses JOIN weather_requests USING (request_id)
    WHERE http_status = 200)"""
WEATHER_BY_DAY = f"""(SELECT date::DATE AS pickup_date, max(temp_max) AS temp_max,
    max(temp_min) AS temp_min, max(precipitation) AS precipitation,
    max(wind_speed_max) AS wind_speed_max FROM {WEATHER} GROUP BY 1)"""
