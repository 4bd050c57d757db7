-- Service periods of every carrier, flight number, origin and destination, split by pauses of over 28 days.
WITH legs AS (
  SELECT DISTINCT UniqueCarrier AS carrier, FlightNum AS flight_num, Origin AS origin, Dest AS dest,
         try(make_date(Year, Month, DayofMonth)) AS date, CRSDepTime AS departure
  FROM flights WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
), dates AS (
  SELECT DISTINCT carrier, flight_num, origin, dest, date FROM legs WHERE date IS NOT NULL
), marked AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY carrier, flight_num, origin, dest ORDER BY date) > 28, true) AS fresh FROM dates
), periods AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY carrier, flight_num, origin, dest ORDER BY date) AS period FROM marked
), times AS (
  SELECT p.carrier, p.flight_num, p.origin, p.dest, p.period, l.departure, count(*) AS n
  FROM periods p JOIN legs l USING (carrier, flight_num, origin, dest, date) GROUP BY ALL
), usual AS (
  SELECT * FROM times QUALIFY row_number() OVER (PARTITION BY carrier, flight_num, origin, dest, period ORDER BY n DESC, departure) = 1
)
SELECT p.carrier, p.flight_num, p.origin, p.dest, min(p.date) AS first_date, max(p.date) AS last_date, count(*) AS days,
       string_agg(DISTINCT isodow(p.date)::VARCHAR, '' ORDER BY isodow(p.date)::VARCHAR) AS weekdays, any_value(u.departure) AS usual_departure
FROM periods p JOIN usual u USING (carrier, flight_num, origin, dest, period)
GROUP BY p.carrier, p.flight_num, p.origin, p.dest, period
