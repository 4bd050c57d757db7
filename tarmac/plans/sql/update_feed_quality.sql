-- (update_id, reason) for every rule a distinct message breaks.
WITH m AS (SELECT DISTINCT * FROM flight_updates),
n AS (SELECT *, upper(trim(status)) AS st FROM m)
SELECT update_id, 'bad_status' AS reason FROM n WHERE st NOT IN ('SCHEDULED', 'DEPARTED', 'ARRIVED', 'CANCELLED', 'DIVERTED')
UNION ALL SELECT update_id, 'unnormalized_status' FROM n WHERE status <> st
UNION ALL SELECT update_id, 'unknown_carrier' FROM n WHERE carrier NOT IN (SELECT Code FROM carriers WHERE Code IS NOT NULL)
UNION ALL SELECT update_id, 'unknown_airport' FROM n
  WHERE origin NOT IN (SELECT iata FROM airports) OR dest NOT IN (SELECT iata FROM airports)
UNION ALL SELECT update_id, 'time_order' FROM n WHERE event_time > received_at
UNION ALL SELECT update_id, 'missing_code' FROM n WHERE st = 'CANCELLED' AND cancellation_code IS NULL
UNION ALL SELECT update_id, 'late' FROM n WHERE received_at > event_time + INTERVAL 1 HOUR
