-- Sessions of each aircraft's messages separated by 3 or more quiet hours.
WITH m AS (SELECT DISTINCT * FROM flight_updates WHERE tail_num IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY tail_num ORDER BY event_time, update_id) IS NULL
                   OR event_time >= lag(event_time) OVER (PARTITION BY tail_num ORDER BY event_time, update_id) + INTERVAL 3 HOUR
                 THEN 1 ELSE 0 END AS starts
  FROM m
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY tail_num ORDER BY event_time, update_id) AS sid FROM g
)
SELECT tail_num, min(event_time) AS session_start, max(event_time) + INTERVAL 3 HOUR AS session_end,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT (carrier, flight_num, flight_date, origin)) AS BIGINT) AS flights
FROM s GROUP BY tail_num, sid
