-- Flights, cancellation rate and mean arrival delay per day of week.
SELECT DayOfWeek, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE Cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate,
       avg(ArrDelay) AS mean_arr_delay
FROM flights GROUP BY DayOfWeek
