-- Monthly on-time performance per carrier.
SELECT UniqueCarrier, Year, Month, CAST(count(*) AS BIGINT) AS scheduled,
       CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted,
       CAST(count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay < 15) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay < 15) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL), 0) AS on_time_rate
FROM flights WHERE UniqueCarrier IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL
GROUP BY UniqueCarrier, Year, Month
