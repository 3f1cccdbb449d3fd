-- Trips that start in a borough of the city, with that borough and the pickup zone's name.
-- The raw tables have detected types, which vary with the data, so each column is cast to a fixed
-- one: a code column is detected as double as soon as one file writes 1.0 for 1.
WITH city_zones AS (
    SELECT CAST(locationid AS BIGINT) AS zone_id, borough, zone_name AS zone
    FROM IDENTIFIER(:zones)
    -- Borough names that stand for no borough of the city; a null borough fails this test too.
    WHERE borough NOT IN ('N/A', 'Unknown', 'EWR')
)
SELECT
    trip.* EXCEPT (
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
        ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount,
        extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge
    ),
    CAST(vendorid AS BIGINT),
    CAST(tpep_pickup_datetime AS TIMESTAMP_NTZ),
    CAST(tpep_dropoff_datetime AS TIMESTAMP_NTZ),
    CAST(passenger_count AS BIGINT),
    CAST(trip_distance AS DOUBLE),
    CAST(ratecodeid AS BIGINT),
    store_and_fwd_flag,
    CAST(pulocationid AS BIGINT),
    CAST(dolocationid AS BIGINT),
    CAST(payment_type AS BIGINT),
    CAST(fare_amount AS DOUBLE),
    CAST(extra AS DOUBLE),
    CAST(mta_tax AS DOUBLE),
    CAST(tip_amount AS DOUBLE),
    CAST(tolls_amount AS DOUBLE),
    CAST(improvement_surcharge AS DOUBLE),
    CAST(total_amount AS DOUBLE),
    CAST(congestion_surcharge AS DOUBLE),
    city_zones.borough,
    city_zones.zone
FROM IDENTIFIER(:trips) AS trip
JOIN city_zones ON zone_id = CAST(pulocationid AS BIGINT)
