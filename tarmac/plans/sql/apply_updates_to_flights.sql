-- The flight table after merging each flight key's latest feed state.
WITH m AS (SELECT DISTINCT * FROM flight_updates),
n AS (SELECT *, upper(trim(status)) AS st FROM m),
s AS (
  SELECT carrier, flight_num, flight_date, origin,
         arg_max(st, (event_time, update_id)) AS status,
         arg_max(dest, (event_time, update_id)) AS dest,
         arg_max(dep_delay, (event_time, update_id)) FILTER (WHERE dep_delay IS NOT NULL) AS dep_delay,
         arg_max(arr_delay, (event_time, update_id)) FILTER (WHERE arr_delay IS NOT NULL) AS arr_delay,
         arg_max(tail_num, (event_time, update_id)) FILTER (WHERE tail_num IS NOT NULL) AS tail_num,
         arg_max(cancellation_code, (event_time, update_id)) FILTER (WHERE st = 'CANCELLED') AS code
  FROM n GROUP BY carrier, flight_num, flight_date, origin
), f AS (SELECT *, try(make_date(Year, Month, DayofMonth)) AS d FROM flights)
SELECT f.Year, f.Month, f.DayofMonth, f.DayOfWeek, f.DepTime, f.CRSDepTime, f.ArrTime, f.CRSArrTime,
       f.UniqueCarrier, f.FlightNum, f.TailNum, f.ActualElapsedTime, f.CRSElapsedTime, f.AirTime,
       coalesce(s.arr_delay, f.ArrDelay) AS ArrDelay, coalesce(s.dep_delay, f.DepDelay) AS DepDelay,
       f.Origin, f.Dest, f.Distance, f.TaxiIn, f.TaxiOut,
       CASE WHEN s.status = 'CANCELLED' THEN 1 ELSE f.Cancelled END AS Cancelled,
       CASE WHEN s.status = 'CANCELLED' THEN s.code ELSE f.CancellationCode END AS CancellationCode,
       CASE WHEN s.status = 'DIVERTED' THEN 1 ELSE f.Diverted END AS Diverted,
       f.CarrierDelay, f.WeatherDelay, f.NASDelay, f.SecurityDelay, f.LateAircraftDelay
FROM f LEFT JOIN s ON s.carrier = f.UniqueCarrier AND s.flight_num = f.FlightNum AND s.origin = f.Origin
  AND s.flight_date = f.d
UNION ALL
SELECT CAST(year(s.flight_date) AS INTEGER), CAST(month(s.flight_date) AS INTEGER), CAST(day(s.flight_date) AS INTEGER),
       CAST(isodow(s.flight_date) AS INTEGER), NULL, NULL, NULL, NULL, s.carrier, s.flight_num, s.tail_num,
       NULL, NULL, NULL, s.arr_delay, s.dep_delay, s.origin, s.dest, NULL, NULL, NULL,
       CASE WHEN s.status = 'CANCELLED' THEN 1 ELSE 0 END, s.code,
       CASE WHEN s.status = 'DIVERTED' THEN 1 ELSE 0 END, NULL, NULL, NULL, NULL, NULL
FROM s WHERE NOT EXISTS (
  SELECT 1 FROM f WHERE f.UniqueCarrier = s.carrier AND f.FlightNum = s.flight_num
    AND f.Origin = s.origin AND f.d = s.flight_date)
