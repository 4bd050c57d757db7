-- Daily flights per carrier with the year-to-date count.
WITH d AS (
  SELECT UniqueCarrier, try(make_date(Year, Month, DayofMonth)) AS date FROM flights WHERE UniqueCarrier IS NOT NULL
), c AS (SELECT UniqueCarrier, date, count(*) AS flights FROM d WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT UniqueCarrier, date, CAST(flights AS BIGINT) AS flights,
       CAST(sum(flights) OVER (PARTITION BY UniqueCarrier, year(date) ORDER BY date) AS BIGINT) AS year_to_date
FROM c
