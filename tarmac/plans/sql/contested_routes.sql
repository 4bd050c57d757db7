-- Routes flown by two or more carriers.
WITH pc AS (
  SELECT Origin, Dest, UniqueCarrier, count(*) AS n FROM flights
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND UniqueCarrier IS NOT NULL
  GROUP BY Origin, Dest, UniqueCarrier
)
SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS carriers, CAST(sum(n) AS BIGINT) AS flights,
       CAST(max(n) AS DOUBLE) / sum(n) AS top_share
FROM pc GROUP BY Origin, Dest HAVING count(*) >= 2
