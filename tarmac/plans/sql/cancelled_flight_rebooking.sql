-- Each cancelled flight with the next flight flown on its route.
WITH legs AS (
  SELECT *, date_diff('day', DATE '1970-01-01', date) * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS departure
  FROM (SELECT *, try(make_date(Year, Month, DayofMonth)) AS date FROM flights)
  WHERE date IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
), cancelled AS (
  SELECT DISTINCT UniqueCarrier, FlightNum, Origin, Dest, date, CRSDepTime, departure FROM legs WHERE Cancelled = 1
)
SELECT c.UniqueCarrier AS carrier, c.FlightNum AS flight_num, c.Origin AS origin, c.Dest AS dest, c.date, c.CRSDepTime AS crs_dep_time,
       f.UniqueCarrier AS next_carrier, f.FlightNum AS next_flight_num, f.date AS next_date, f.CRSDepTime AS next_dep_time,
       f.departure - c.departure AS wait_minutes
FROM cancelled c LEFT JOIN legs f
  ON f.Cancelled = 0 AND f.Diverted = 0 AND f.Origin = c.Origin AND f.Dest = c.Dest AND f.departure > c.departure
QUALIFY row_number() OVER (PARTITION BY c.UniqueCarrier, c.FlightNum, c.Origin, c.Dest, c.date, c.CRSDepTime
                           ORDER BY f.departure, f.UniqueCarrier NULLS LAST, f.FlightNum) = 1
