-- Per directed route: flights, cancellations, diversions, mean delays and distance.
SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted,
       avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay, avg(Distance) AS mean_distance
FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL
GROUP BY Origin, Dest
