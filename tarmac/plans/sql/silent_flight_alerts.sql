-- Flights without a final status in the six hours after their first departure message.
WITH m AS (SELECT *, upper(trim(status)) AS st FROM (SELECT DISTINCT * FROM flight_updates)),
d AS (
  SELECT carrier, flight_num, flight_date, origin, arg_min(dest, (event_time, update_id)) AS dest,
         min(event_time) AS departed_at
  FROM m WHERE st = 'DEPARTED' GROUP BY carrier, flight_num, flight_date, origin
)
SELECT * FROM d
WHERE departed_at + INTERVAL 6 HOUR <= (SELECT max(event_time) FROM flight_updates)
  AND NOT EXISTS (
    SELECT 1 FROM m
    WHERE m.carrier = d.carrier AND m.flight_num = d.flight_num AND m.flight_date = d.flight_date
      AND m.origin = d.origin AND st IN ('ARRIVED', 'DIVERTED', 'CANCELLED')
      AND event_time BETWEEN departed_at AND departed_at + INTERVAL 6 HOUR)
