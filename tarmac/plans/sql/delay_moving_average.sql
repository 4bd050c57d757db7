-- Centred 11-day mean of departure delay over flights, one row per valid date.
WITH d AS (
  SELECT try(make_date(Year, Month, DayofMonth)) AS date, DepDelay FROM flights
), day AS (
  SELECT date, sum(DepDelay) AS s, count(DepDelay) AS n FROM d WHERE date IS NOT NULL GROUP BY date
)
SELECT strftime(a.date, '%Y-%m-%d') AS date,
       CAST(sum(b.s) AS DOUBLE) / nullif(sum(b.n), 0) AS moving_average
FROM day a JOIN day b ON b.date BETWEEN a.date - INTERVAL 5 DAY AND a.date + INTERVAL 5 DAY
GROUP BY a.date
ORDER BY a.date
