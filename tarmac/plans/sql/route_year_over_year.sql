-- Route flights in 2019 and 2020 and the change.
WITH r AS (
  SELECT Origin, Dest,
         CAST(count(*) FILTER (WHERE Year = 2019) AS BIGINT) AS flights_first,
         CAST(count(*) FILTER (WHERE Year = 2020) AS BIGINT) AS flights_second
  FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND Year IN (2019, 2020)
  GROUP BY Origin, Dest
)
SELECT Origin, Dest, flights_first, flights_second, flights_second - flights_first AS change,
       CASE WHEN flights_first > 0 THEN CAST(flights_second - flights_first AS DOUBLE) / flights_first END AS pct_change
FROM r
