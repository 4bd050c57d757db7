-- Busiest calendar day per origin, earliest on ties.
WITH d AS (
  SELECT Origin, try(make_date(Year, Month, DayofMonth)) AS date FROM flights WHERE Origin IS NOT NULL
), c AS (
  SELECT Origin, date, CAST(count(*) AS BIGINT) AS departures FROM d WHERE date IS NOT NULL GROUP BY Origin, date
)
SELECT Origin, date, departures FROM (
  SELECT *, row_number() OVER (PARTITION BY Origin ORDER BY departures DESC, date) AS r FROM c
) WHERE r = 1
