-- Flight codes matching no dimension row.
SELECT 'carrier' AS kind, UniqueCarrier AS code, CAST(count(*) AS BIGINT) AS flights FROM flights
WHERE UniqueCarrier IS NOT NULL AND UniqueCarrier NOT IN (SELECT Code FROM carriers WHERE Code IS NOT NULL)
GROUP BY UniqueCarrier
UNION ALL
SELECT 'origin', Origin, CAST(count(*) AS BIGINT) FROM flights
WHERE Origin IS NOT NULL AND Origin NOT IN (SELECT iata FROM airports) GROUP BY Origin
UNION ALL
SELECT 'dest', Dest, CAST(count(*) AS BIGINT) FROM flights
WHERE Dest IS NOT NULL AND Dest NOT IN (SELECT iata FROM airports) GROUP BY Dest
