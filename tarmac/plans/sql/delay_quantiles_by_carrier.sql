-- Exact arrival-delay percentiles per carrier.
SELECT UniqueCarrier, CAST(count(ArrDelay) AS BIGINT) AS n,
       CAST(quantile_cont(ArrDelay, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(ArrDelay, 0.9) AS DOUBLE) AS p90,
       CAST(quantile_cont(ArrDelay, 0.95) AS DOUBLE) AS p95, CAST(quantile_cont(ArrDelay, 0.99) AS DOUBLE) AS p99
FROM flights WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier
