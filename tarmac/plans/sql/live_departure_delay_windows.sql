-- Hourly departures per origin by event time.
WITH m AS (SELECT DISTINCT * FROM flight_updates),
d AS (SELECT *, date_trunc('hour', event_time) AS ws FROM m WHERE upper(trim(status)) = 'DEPARTED')
SELECT origin, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT (carrier, flight_num, flight_date, origin)) AS BIGINT) AS flights,
       avg(dep_delay) AS mean_dep_delay
FROM d GROUP BY origin, ws
