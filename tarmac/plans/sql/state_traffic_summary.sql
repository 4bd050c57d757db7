-- Departures, cancellation rate and mean departure delay per origin state.
WITH s AS (SELECT DISTINCT iata, state FROM airports)
SELECT s.state, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE f.Cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate,
       avg(f.DepDelay) AS mean_dep_delay
FROM flights f JOIN s ON f.Origin = s.iata
GROUP BY s.state
