-- Status periods of every flight over all distinct messages, in order of event time.
WITH m AS (SELECT DISTINCT carrier, flight_num, flight_date, origin, event_time, update_id,
                  upper(trim(status)) AS st FROM flight_updates),
marked AS (
  SELECT *, CASE WHEN st = lag(st) OVER w THEN 0 ELSE 1 END AS starts
  FROM m WINDOW w AS (PARTITION BY carrier, flight_num, flight_date, origin ORDER BY event_time, update_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY carrier, flight_num, flight_date, origin
                              ORDER BY event_time, update_id ROWS UNBOUNDED PRECEDING) AS period
  FROM marked
),
periods AS (
  SELECT carrier, flight_num, flight_date, origin, CAST(period AS INTEGER) AS period, min(st) AS status,
         min(event_time) AS valid_from, count(*) AS messages
  FROM numbered GROUP BY ALL
)
SELECT carrier, flight_num, flight_date, origin, period, status, valid_from,
       lead(valid_from) OVER (PARTITION BY carrier, flight_num, flight_date, origin ORDER BY period) AS valid_to,
       messages
FROM periods
