-- Longest run of consecutive late (arrival delay >= 15) legs per aircraft and day.
WITH legs AS (
  SELECT DISTINCT * FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND TailNum <> '' AND DepTime IS NOT NULL AND ArrTime IS NOT NULL
), d AS (
  SELECT *, try(make_date(Year, Month, DayofMonth)) AS date, coalesce(ArrDelay >= 15, false) AS late FROM legs
), o AS (
  SELECT TailNum, date, late,
         sum(CASE WHEN late THEN 0 ELSE 1 END) OVER (PARTITION BY TailNum, date ORDER BY DepTime, ArrTime, FlightNum, Origin NULLS FIRST, Year NULLS FIRST, Month NULLS FIRST, DayofMonth NULLS FIRST, DayOfWeek NULLS FIRST, CRSDepTime NULLS FIRST, CRSArrTime NULLS FIRST, UniqueCarrier NULLS FIRST, ActualElapsedTime NULLS FIRST, CRSElapsedTime NULLS FIRST, AirTime NULLS FIRST, ArrDelay NULLS FIRST, DepDelay NULLS FIRST, Dest NULLS FIRST, Distance NULLS FIRST, TaxiIn NULLS FIRST, TaxiOut NULLS FIRST, Cancelled NULLS FIRST, CancellationCode NULLS FIRST, Diverted NULLS FIRST, CarrierDelay NULLS FIRST, WeatherDelay NULLS FIRST, NASDelay NULLS FIRST, SecurityDelay NULLS FIRST, LateAircraftDelay NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM d WHERE date IS NOT NULL
), r AS (
  SELECT TailNum, date, island, count(*) AS n, count(*) FILTER (WHERE late) AS run FROM o GROUP BY 1, 2, 3
)
SELECT TailNum, date, CAST(sum(n) AS BIGINT) AS legs, CAST(max(run) AS INTEGER) AS longest_late_run
FROM r GROUP BY TailNum, date
