-- Planned same-carrier connections (45-180 minutes, not back to the origin) and how many were broken.
WITH legs AS (
  SELECT DISTINCT *, try(make_date(Year, Month, DayofMonth)) AS date,
         (CRSDepTime // 100) * 60 + CRSDepTime % 100 AS dep_m, (CRSArrTime // 100) * 60 + CRSArrTime % 100 AS arr_m
  FROM flights
  WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
    AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL
), v AS (SELECT * FROM legs WHERE date IS NOT NULL), pairs AS (
  SELECT a.Dest AS airport, a.UniqueCarrier AS carrier, b.dep_m - a.arr_m + b.DepDelay - a.ArrDelay AS left_over,
         coalesce(a.Cancelled = 1, false) OR coalesce(b.Cancelled = 1, false) OR coalesce(a.Diverted = 1, false) AS lost
  FROM v a JOIN v b
    ON a.UniqueCarrier = b.UniqueCarrier AND a.date = b.date AND a.Dest = b.Origin
   AND a.Origin <> b.Dest AND b.dep_m - a.arr_m BETWEEN 45 AND 180
)
SELECT airport, carrier, count(*) AS planned, count(*) FILTER (lost) AS lost_to_cancellation,
       count(*) FILTER (NOT lost AND left_over < 45) AS lost_to_delay
FROM pairs GROUP BY airport, carrier
