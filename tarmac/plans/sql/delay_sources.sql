-- Per airport: unbroken series of late legs of an aircraft that began there, their later
-- legs, and the minutes that a late aircraft cost those.
WITH legs AS (
  SELECT DISTINCT * FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND TailNum <> '' AND DepTime IS NOT NULL AND ArrTime IS NOT NULL
), d AS (
  SELECT *, try(make_date(Year, Month, DayofMonth)) AS date, coalesce(ArrDelay >= 15, false) AS late FROM legs
), n AS (
  SELECT *, row_number() OVER (PARTITION BY TailNum, date ORDER BY DepTime, ArrTime, FlightNum, Origin NULLS FIRST, Dest NULLS FIRST, Year NULLS FIRST, Month NULLS FIRST, DayofMonth NULLS FIRST, DayOfWeek NULLS FIRST, CRSDepTime NULLS FIRST, CRSArrTime NULLS FIRST, UniqueCarrier NULLS FIRST, ActualElapsedTime NULLS FIRST, CRSElapsedTime NULLS FIRST, AirTime NULLS FIRST, ArrDelay NULLS FIRST, DepDelay NULLS FIRST, Distance NULLS FIRST, TaxiIn NULLS FIRST, TaxiOut NULLS FIRST, Cancelled NULLS FIRST, CancellationCode NULLS FIRST, Diverted NULLS FIRST, CarrierDelay NULLS FIRST, WeatherDelay NULLS FIRST, NASDelay NULLS FIRST, SecurityDelay NULLS FIRST, LateAircraftDelay NULLS FIRST) AS r
  FROM d WHERE date IS NOT NULL
), o AS (
  SELECT *, count(*) FILTER (WHERE NOT late) OVER (PARTITION BY TailNum, date ORDER BY r) AS run FROM n
), s AS (
  SELECT arg_min(struct_pack(a := Origin), r).a AS airport, count(*) - 1 AS later, min(r) AS first_leg,
         sum(coalesce(LateAircraftDelay, 0)) - arg_min(coalesce(LateAircraftDelay, 0), r) AS minutes
  FROM o WHERE late GROUP BY TailNum, date, run
)
SELECT airport, count(*) AS runs, CAST(sum(later) AS BIGINT) AS later_legs, CAST(sum(minutes) AS BIGINT) AS passed_on_minutes
FROM s WHERE airport IS NOT NULL GROUP BY airport
