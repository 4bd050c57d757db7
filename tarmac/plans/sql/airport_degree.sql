-- Distinct destinations and origins per airport.
WITH e AS (SELECT DISTINCT Origin, Dest FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
n AS (SELECT Origin AS airport FROM e UNION SELECT Dest FROM e)
SELECT n.airport,
       CAST((SELECT count(*) FROM e WHERE e.Origin = n.airport) AS BIGINT) AS out_degree,
       CAST((SELECT count(*) FROM e WHERE e.Dest = n.airport) AS BIGINT) AS in_degree
FROM n
