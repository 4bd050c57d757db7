-- Exact median and 90th percentile of taxi-out per origin.
SELECT Origin, CAST(count(TaxiOut) AS BIGINT) AS n,
       CAST(quantile_cont(TaxiOut, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(TaxiOut, 0.9) AS DOUBLE) AS p90
FROM flights WHERE Origin IS NOT NULL GROUP BY Origin
