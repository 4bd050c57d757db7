-- Tail numbers flown under two or more carriers.
SELECT TailNum, CAST(count(DISTINCT UniqueCarrier) AS BIGINT) AS carriers, CAST(count(*) AS BIGINT) AS flights
FROM flights WHERE TailNum <> '' AND UniqueCarrier IS NOT NULL
GROUP BY TailNum HAVING count(DISTINCT UniqueCarrier) >= 2
