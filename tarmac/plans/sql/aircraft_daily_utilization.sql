-- Legs, block minutes and airborne minutes per aircraft and day.
WITH d AS (
  SELECT TailNum, try(make_date(Year, Month, DayofMonth)) AS date, ActualElapsedTime, AirTime
  FROM flights WHERE Cancelled = 0 AND TailNum <> ''
)
SELECT TailNum, date, CAST(count(*) AS BIGINT) AS legs,
       CAST(coalesce(sum(ActualElapsedTime), 0) AS BIGINT) AS block_minutes,
       CAST(coalesce(sum(AirTime), 0) AS BIGINT) AS air_minutes
FROM d WHERE date IS NOT NULL GROUP BY TailNum, date
