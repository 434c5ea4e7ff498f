-- Frequency order of carrier, origin, destination and cancellation code values.
WITH prepared AS (
    SELECT * FROM (
        SELECT fl_date, op_carrier, origin, dest, crs_dep_time, crs_arr_time, crs_elapsed_time, distance,
               TRY_CAST(trunc(TRY_CAST(coalesce(cancelled, '0') AS DOUBLE)) AS INTEGER) AS cancelled,
               coalesce(cancellation_code, '0') AS cancellation_code
        FROM flights)
    WHERE fl_date IS NOT NULL AND op_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL AND crs_elapsed_time IS NOT NULL
      AND distance IS NOT NULL AND cancelled IS NOT NULL
),
s AS (SELECT 'op_carrier' AS "column", op_carrier AS value FROM prepared
      UNION ALL SELECT 'origin', origin FROM prepared
      UNION ALL SELECT 'dest', dest FROM prepared
      UNION ALL SELECT 'cancellation_code', cancellation_code FROM prepared),
c AS (SELECT "column", value, count(*)::BIGINT AS count FROM s GROUP BY 1, 2)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) - 1)::INTEGER AS idx, count FROM c
