-- Week-over-week change in mean departure delay per origin.
WITH d AS (
  SELECT Origin, try(make_date(Year, Month, DayofMonth)) AS date, DepDelay FROM flights WHERE Origin IS NOT NULL
), wk AS (
  SELECT Origin, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS flights,
         avg(DepDelay) AS mean_dep_delay
  FROM d WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT a.Origin, a.week_start, a.flights, a.mean_dep_delay, a.mean_dep_delay - b.mean_dep_delay AS change
FROM wk a LEFT JOIN wk b ON b.Origin = a.Origin AND b.week_start = a.week_start - INTERVAL 7 DAY
