-- Departure delay by scheduled departure hour.
SELECT CAST((CRSDepTime // 100) % 24 AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS flights,
       avg(DepDelay) AS mean_dep_delay,
       avg(CASE WHEN DepDelay IS NULL THEN NULL WHEN DepDelay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM flights GROUP BY 1
