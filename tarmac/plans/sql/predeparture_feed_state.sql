-- What the feed knew of each flight two hours before its scheduled departure.
WITH legs AS (
  SELECT DISTINCT UniqueCarrier AS carrier, FlightNum AS flight_num, try(make_date(Year, Month, DayofMonth)) AS flight_date, Origin AS origin,
         CRSDepTime AS crs_dep_time, Cancelled AS cancelled, DepDelay AS dep_delay
  FROM flights WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL
), messages AS (
  SELECT DISTINCT ON (update_id) * FROM flight_updates
), known AS (
  SELECT l.*, m.update_id, m.event_time, upper(trim(m.status)) AS status, m.dep_delay AS delay
  FROM legs l LEFT JOIN messages m
    ON m.carrier = l.carrier AND m.flight_num = l.flight_num AND m.flight_date = l.flight_date AND m.origin = l.origin
   AND m.received_at <= l.flight_date::TIMESTAMP + to_minutes(l.crs_dep_time // 100 * 60 + l.crs_dep_time % 100 - 120)
  WHERE l.flight_date IS NOT NULL
)
SELECT carrier, flight_num, flight_date, origin, crs_dep_time, cancelled, dep_delay,
       first(status ORDER BY event_time DESC, update_id DESC) AS known_status,
       first(delay ORDER BY event_time DESC, update_id DESC) FILTER (delay IS NOT NULL) AS known_dep_delay,
       count(update_id) AS known_messages
FROM known GROUP BY carrier, flight_num, flight_date, origin, crs_dep_time, cancelled, dep_delay
