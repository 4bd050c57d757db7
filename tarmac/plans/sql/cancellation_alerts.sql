-- Origins with 3+ distinct flights cancelled in a 3-hour window starting on the hour.
WITH m AS (SELECT DISTINCT * FROM flight_updates),
c AS (SELECT * FROM m WHERE upper(trim(status)) = 'CANCELLED'),
w AS (
  SELECT c.*, date_trunc('hour', event_time) - k * INTERVAL 1 HOUR AS ws
  FROM c, (VALUES (0), (1), (2)) AS t(k)
)
SELECT origin, ws AS window_start, ws + INTERVAL 3 HOUR AS window_end,
       CAST(count(DISTINCT (carrier, flight_num, flight_date, origin)) AS BIGINT) AS cancelled_flights
FROM w GROUP BY origin, ws
HAVING count(DISTINCT (carrier, flight_num, flight_date, origin)) >= 3
