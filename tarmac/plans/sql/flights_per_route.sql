-- Flights per directed route.
SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS flights
FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL
GROUP BY Origin, Dest
ORDER BY flights DESC, Origin, Dest
