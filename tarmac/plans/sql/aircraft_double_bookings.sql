-- Pairs of legs scheduled for one aircraft at overlapping times.
WITH timed AS (
  SELECT *, try(make_date(Year, Month, DayofMonth)) AS date,
         date_diff('day', DATE '1970-01-01', try(make_date(Year, Month, DayofMonth))) * 1440
           + (CRSDepTime // 100) * 60 + CRSDepTime % 100 AS s,
         (CRSArrTime // 100) * 60 + CRSArrTime % 100 AS clock
  FROM flights WHERE Cancelled = 0 AND TailNum <> ''
), moments AS (
  SELECT *, unnest(range(-2, 3)) * 1440 + (s + CRSElapsedTime) // 1440 * 1440 + clock AS e FROM timed
), ended AS (
  SELECT TailNum, UniqueCarrier, FlightNum, Origin, Dest, date, s, arg_min(e, abs(e - s - CRSElapsedTime) * 2 + (e > s + CRSElapsedTime)::INT) AS e
  FROM moments WHERE e IS NOT NULL
  GROUP BY TailNum, UniqueCarrier, FlightNum, Origin, Dest, date, s, CRSElapsedTime, clock
), legs AS (
  SELECT TailNum, UniqueCarrier, FlightNum, Origin, Dest, s, e, min(date) AS date,
         row_number() OVER (ORDER BY s, FlightNum NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST, UniqueCarrier NULLS FIRST, e) AS place
  FROM ended GROUP BY TailNum, UniqueCarrier, FlightNum, Origin, Dest, s, e
)
SELECT a.TailNum AS tail_num, a.date AS first_date, a.UniqueCarrier AS first_carrier, a.FlightNum AS first_flight_num, a.Origin AS first_origin,
       b.date AS second_date, b.UniqueCarrier AS second_carrier, b.FlightNum AS second_flight_num, b.Origin AS second_origin,
       least(a.e, b.e) - b.s AS overlap_minutes
FROM legs a JOIN legs b ON a.TailNum = b.TailNum AND a.place < b.place AND least(a.e, b.e) > b.s
