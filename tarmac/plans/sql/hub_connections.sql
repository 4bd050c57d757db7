-- Same-carrier connections (45-180 minutes, not back to the origin) per airport and day.
WITH legs AS (
  SELECT UniqueCarrier, Origin, Dest, try(make_date(Year, Month, DayofMonth)) AS date,
         (DepTime // 100) * 60 + DepTime % 100 AS dep_m, (ArrTime // 100) * 60 + ArrTime % 100 AS arr_m
  FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND UniqueCarrier IS NOT NULL AND Origin IS NOT NULL
    AND Dest IS NOT NULL AND DepTime IS NOT NULL AND ArrTime IS NOT NULL
), v AS (SELECT * FROM legs WHERE date IS NOT NULL)
SELECT a.Dest AS airport, a.date, CAST(count(*) AS BIGINT) AS connections
FROM v a JOIN v b
  ON a.UniqueCarrier = b.UniqueCarrier AND a.date = b.date AND a.Dest = b.Origin
 AND a.Origin <> b.Dest AND b.dep_m - a.arr_m BETWEEN 45 AND 180
GROUP BY a.Dest, a.date
