-- Dense rank of carriers per month by on-time arrival rate.
WITH p AS (
  SELECT Year, Month, UniqueCarrier,
         CAST(count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL) AS BIGINT) AS completed,
         CAST(count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay < 15) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL), 0) AS on_time_rate
  FROM flights WHERE UniqueCarrier IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL
  GROUP BY Year, Month, UniqueCarrier
)
SELECT Year, Month, UniqueCarrier, completed, on_time_rate,
       CAST(dense_rank() OVER (PARTITION BY Year, Month ORDER BY on_time_rate DESC) AS INTEGER) AS rank
FROM p WHERE completed > 0
