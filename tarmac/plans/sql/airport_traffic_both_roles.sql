-- Departures, arrivals and movements per airport.
WITH o AS (
  SELECT Origin AS airport, 1 AS dep, 0 AS arr FROM flights WHERE Origin IS NOT NULL
  UNION ALL
  SELECT Dest, 0, 1 FROM flights WHERE Dest IS NOT NULL
)
SELECT airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(count(*) AS BIGINT) AS movements
FROM o GROUP BY airport ORDER BY movements DESC, airport
