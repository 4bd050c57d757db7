-- LAS to JFK flights per carrier name.
SELECT c.Description, CAST(count(*) AS BIGINT) AS Num
FROM flights f JOIN carriers c ON f.UniqueCarrier = c.Code
WHERE f.Origin = 'LAS' AND f.Dest = 'JFK'
GROUP BY c.Description
ORDER BY Num DESC, c.Description
