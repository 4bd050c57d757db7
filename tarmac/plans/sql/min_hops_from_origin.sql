-- Fewest flown legs from LAS to each reachable airport.
WITH RECURSIVE e AS (
  SELECT DISTINCT Origin AS src, Dest AS dst FROM flights
  WHERE Cancelled = 0 AND Origin IS NOT NULL AND Dest IS NOT NULL
), bfs(airport, hops) AS (
  SELECT 'LAS', 0
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN e ON e.src = b.airport WHERE b.hops < 64
)
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY airport
