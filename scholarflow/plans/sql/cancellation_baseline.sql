-- Majority-class baseline over prepared flights.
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
c AS (SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled,
             count(*) FILTER (WHERE cancelled = 0) AS zero FROM prepared)
SELECT rows, cancelled, CASE WHEN rows - zero > zero THEN 1 ELSE 0 END AS majority_class,
       greatest(zero, rows - zero) / rows AS majority_share FROM c
