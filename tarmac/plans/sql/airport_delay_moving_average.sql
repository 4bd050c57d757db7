-- Centred 11-day mean of departure delay per origin airport.
WITH d AS (
  SELECT Origin, try(make_date(Year, Month, DayofMonth)) AS date, DepDelay FROM flights
  WHERE Origin IS NOT NULL
), day AS (
  SELECT Origin, date, sum(DepDelay) AS s, count(DepDelay) AS n
  FROM d WHERE date IS NOT NULL GROUP BY Origin, date
)
SELECT a.Origin, a.date, CAST(sum(b.s) AS DOUBLE) / nullif(sum(b.n), 0) AS moving_average
FROM day a JOIN day b
  ON b.Origin = a.Origin AND b.date BETWEEN a.date - INTERVAL 5 DAY AND a.date + INTERVAL 5 DAY
GROUP BY a.Origin, a.date
