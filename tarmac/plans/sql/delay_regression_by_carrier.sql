-- The delay regression line per carrier (zero-filled missing means).
WITH p AS (
  SELECT UniqueCarrier, CAST(DepDelay AS DOUBLE) AS x, avg(WeatherDelay) AS y
  FROM flights WHERE UniqueCarrier IS NOT NULL AND DepDelay >= 0
  GROUP BY UniqueCarrier, DepDelay
), c AS (SELECT DISTINCT UniqueCarrier FROM flights WHERE UniqueCarrier IS NOT NULL),
s AS (
  SELECT UniqueCarrier, count(*)::DOUBLE AS n, sum(x) AS sx, sum(x * x) AS sxx,
         coalesce(sum(y), 0) AS sy, coalesce(sum(x * y), 0) AS sxy, count(y) AS ny
  FROM p GROUP BY UniqueCarrier
), f AS (
  SELECT *, CASE WHEN ny > 0 AND n * sxx - sx * sx <> 0
                 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS slope
  FROM s
)
SELECT c.UniqueCarrier, (f.sy - f.slope * f.sx) / f.n AS intercept, f.slope
FROM c LEFT JOIN f USING (UniqueCarrier)
