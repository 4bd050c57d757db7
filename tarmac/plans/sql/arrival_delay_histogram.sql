-- Arrival delays in 15-minute bins.
SELECT CAST(floor(ArrDelay / 15.0) * 15 AS INTEGER) AS bin_start, CAST(count(*) AS BIGINT) AS flights
FROM flights WHERE ArrDelay IS NOT NULL GROUP BY 1
