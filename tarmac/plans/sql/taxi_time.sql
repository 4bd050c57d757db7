-- Pooled mean of (Origin, TaxiIn) and (Dest, TaxiOut) observations per airport.
WITH obs AS (
  SELECT Origin AS airport, TaxiIn AS v FROM flights
  UNION ALL
  SELECT Dest AS airport, TaxiOut AS v FROM flights
)
SELECT airport, avg(CAST(v AS DOUBLE)) AS taxi
FROM obs WHERE airport IS NOT NULL
GROUP BY airport
ORDER BY taxi ASC NULLS FIRST, airport
