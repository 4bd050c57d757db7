-- Unweighted line through the mean weather delay at each departure delay >= 0,
-- points without a weather delay left out.
WITH p AS (
  SELECT CAST(DepDelay AS DOUBLE) AS x, avg(WeatherDelay) AS y
  FROM flights WHERE DepDelay >= 0 GROUP BY DepDelay
  HAVING count(WeatherDelay) > 0
), s AS (
  SELECT count(*)::DOUBLE AS n, sum(x) AS sx, sum(x * x) AS sxx,
         sum(y) AS sy, sum(x * y) AS sxy FROM p
), f AS (
  SELECT *, CASE WHEN n >= 2 AND n * sxx - sx * sx <> 0
                 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS slope
  FROM s
)
SELECT (sy - slope * sx) / n AS intercept, slope FROM f
