-- Days whose mean departure delay is 3+ deviations from the prior 28 days' daily means.
WITH d AS (
  SELECT try(make_date(Year, Month, DayofMonth)) AS date, DepDelay FROM flights
), m AS (
  SELECT date, avg(DepDelay) AS mean_dep_delay FROM d WHERE date IS NOT NULL GROUP BY date
  HAVING count(DepDelay) > 0
), b AS (
  SELECT a.date, a.mean_dep_delay, avg(p.mean_dep_delay) AS baseline_mean,
         stddev_pop(p.mean_dep_delay) AS baseline_std, count(p.mean_dep_delay) AS k
  FROM m a JOIN m p ON p.date BETWEEN a.date - INTERVAL 28 DAY AND a.date - INTERVAL 1 DAY
  GROUP BY a.date, a.mean_dep_delay
)
SELECT date, mean_dep_delay, baseline_mean, baseline_std, (mean_dep_delay - baseline_mean) / baseline_std AS z
FROM b WHERE k >= 7 AND baseline_std > 0 AND abs((mean_dep_delay - baseline_mean) / baseline_std) >= 3
