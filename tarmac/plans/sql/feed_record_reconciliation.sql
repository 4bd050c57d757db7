-- Per carrier and month: flight keys of the feed and of the flight record, and
-- keys of both where no record row has the feed's outcome or delays.
WITH m AS (SELECT DISTINCT * FROM flight_updates),
n AS (SELECT *, upper(trim(status)) AS st FROM m),
s AS (
  SELECT carrier, flight_num, flight_date, origin,
         arg_max(st, (event_time, update_id)) AS status,
         arg_max(dep_delay, (event_time, update_id)) FILTER (WHERE dep_delay IS NOT NULL) AS dep,
         arg_max(arr_delay, (event_time, update_id)) FILTER (WHERE arr_delay IS NOT NULL) AS arr
  FROM n GROUP BY carrier, flight_num, flight_date, origin
), f AS (
  SELECT *, try(make_date(Year, Month, DayofMonth)) AS d FROM flights WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL
), k AS (
  SELECT coalesce(s.carrier, f.UniqueCarrier) AS carrier, coalesce(s.flight_num, f.FlightNum) AS num,
         coalesce(s.flight_date, f.d) AS day, coalesce(s.origin, f.Origin) AS org,
         bool_or(s.carrier IS NOT NULL) AS fed, bool_or(f.Origin IS NOT NULL) AS rec,
         bool_or(coalesce(f.Cancelled = (s.status = 'CANCELLED')::INT AND f.Diverted = (s.status = 'DIVERTED')::INT, false)) AS same,
         bool_or(s.dep IS NULL OR coalesce(f.DepDelay = s.dep, false)) AS same_dep,
         bool_or(s.arr IS NULL OR coalesce(f.ArrDelay = s.arr, false)) AS same_arr
  FROM s FULL JOIN (SELECT * FROM f WHERE d IS NOT NULL) f
    ON s.carrier = f.UniqueCarrier AND s.flight_num = f.FlightNum AND s.flight_date = f.d AND s.origin = f.Origin
  GROUP BY ALL
)
SELECT carrier, CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) FILTER (WHERE fed AND NOT rec) AS feed_only, count(*) FILTER (WHERE rec AND NOT fed) AS record_only,
       count(*) FILTER (WHERE fed AND rec) AS in_both, count(*) FILTER (WHERE fed AND rec AND NOT same) AS outcome_differs,
       count(*) FILTER (WHERE fed AND rec AND NOT same_dep) AS dep_delay_differs,
       count(*) FILTER (WHERE fed AND rec AND NOT same_arr) AS arr_delay_differs
FROM k GROUP BY carrier, month
