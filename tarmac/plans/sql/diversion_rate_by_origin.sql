-- Diverted share per origin.
SELECT Origin, CAST(count(*) AS BIGINT) AS flights, CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted,
       CAST(count(*) FILTER (WHERE Diverted = 1) AS DOUBLE) / count(*) AS rate
FROM flights WHERE Origin IS NOT NULL GROUP BY Origin ORDER BY rate DESC, Origin
