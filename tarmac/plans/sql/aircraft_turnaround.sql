-- Ground time between consecutive distinct legs of one aircraft on one day.
WITH legs AS (
  SELECT DISTINCT * FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND TailNum <> '' AND DepTime IS NOT NULL AND ArrTime IS NOT NULL
), d AS (
  SELECT *, try(make_date(Year, Month, DayofMonth)) AS date FROM legs
), o AS (
  SELECT *, row_number() OVER w AS seq, lead(FlightNum) OVER w AS to_flight, lead(Origin) OVER w AS next_origin,
         lead(DepTime) OVER w AS next_dep, lead(1) OVER w AS has_next
  FROM d WHERE date IS NOT NULL
  WINDOW w AS (PARTITION BY TailNum, date ORDER BY DepTime, ArrTime, FlightNum, Origin NULLS FIRST, Year NULLS FIRST, Month NULLS FIRST, DayofMonth NULLS FIRST, DayOfWeek NULLS FIRST, CRSDepTime NULLS FIRST, CRSArrTime NULLS FIRST, UniqueCarrier NULLS FIRST, ActualElapsedTime NULLS FIRST, CRSElapsedTime NULLS FIRST, AirTime NULLS FIRST, ArrDelay NULLS FIRST, DepDelay NULLS FIRST, Dest NULLS FIRST, Distance NULLS FIRST, TaxiIn NULLS FIRST, TaxiOut NULLS FIRST, Cancelled NULLS FIRST, CancellationCode NULLS FIRST, Diverted NULLS FIRST, CarrierDelay NULLS FIRST, WeatherDelay NULLS FIRST, NASDelay NULLS FIRST, SecurityDelay NULLS FIRST, LateAircraftDelay NULLS FIRST)
)
SELECT TailNum, date, CAST(seq AS INTEGER) AS seq, FlightNum AS from_flight, to_flight, Dest AS station,
       coalesce(Dest = next_origin, false) AS station_match,
       CAST(((next_dep // 100) * 60 + next_dep % 100) - ((ArrTime // 100) * 60 + ArrTime % 100) AS INTEGER) AS ground_minutes
FROM o WHERE has_next IS NOT NULL
