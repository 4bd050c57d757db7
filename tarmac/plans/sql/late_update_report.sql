-- Messages, late messages and worst lag per origin and flight date.
WITH m AS (SELECT DISTINCT * FROM flight_updates)
SELECT origin, flight_date, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR) AS BIGINT) AS late_messages,
       CAST(max(floor(epoch_us(received_at) / 1e6 - epoch_us(event_time) / 1e6)) AS BIGINT) AS max_lag_seconds
FROM m GROUP BY origin, flight_date
