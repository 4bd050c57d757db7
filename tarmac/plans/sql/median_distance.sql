-- Exact, interpolated median distance.
SELECT CAST(quantile_cont(Distance, 0.5) AS DOUBLE) AS median_distance FROM flights
