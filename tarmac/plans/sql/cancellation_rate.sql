-- Cancelled share of departures per origin with any cancellation, named by airport.
WITH t AS (
  SELECT Origin, count(*) AS total, count(*) FILTER (WHERE Cancelled = 1) AS cancelled
  FROM flights WHERE Origin IS NOT NULL GROUP BY Origin
)
SELECT a.airport, a.city, CAST(t.cancelled AS DOUBLE) / t.total AS percentage
FROM t JOIN airports a ON a.iata = t.Origin
WHERE t.cancelled > 0
ORDER BY percentage DESC, a.airport DESC
