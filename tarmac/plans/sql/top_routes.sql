-- The ten busiest directed routes, ranked.
WITH r AS (
  SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS flights
  FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest
), k AS (
  SELECT CAST(row_number() OVER (ORDER BY flights DESC, Origin, Dest) AS INTEGER) AS rank, * FROM r
)
SELECT rank, Origin, Dest, flights FROM k WHERE rank <= 10 ORDER BY rank
