-- Unweighted line through the mean weather delay at each departure delay >= 0;
-- a point with no weather delay counts as y = 0.
WITH p AS (
  SELECT CAST(DepDelay AS DOUBLE) AS x, avg(WeatherDelay) AS y
  FROM flights WHERE DepDelay >= 0 GROUP BY DepDelay
), s AS (
  SELECT count(*)::DOUBLE AS n, sum(x) AS sx, sum(x * x) AS sxx,
         coalesce(sum(y), 0) AS sy, coalesce(sum(x * y), 0) AS sxy, count(y) AS ny
  FROM p
), f AS (
  SELECT *, CASE WHEN ny > 0 AND n * sxx - sx * sx <> 0
                 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS slope
  FROM s
)
SELECT (sy - slope * sx) / n AS intercept, slope FROM f
