-- Latest state of every flight key over all distinct messages.
WITH m AS (SELECT DISTINCT * FROM flight_updates),
n AS (SELECT *, upper(trim(status)) AS st FROM m)
SELECT carrier, flight_num, flight_date, origin,
       arg_max(st, (event_time, update_id)) AS status,
       max(event_time) AS status_time,
       arg_max(dep_delay, (event_time, update_id)) FILTER (WHERE dep_delay IS NOT NULL) AS dep_delay,
       arg_max(arr_delay, (event_time, update_id)) FILTER (WHERE arr_delay IS NOT NULL) AS arr_delay,
       arg_max(tail_num, (event_time, update_id)) FILTER (WHERE tail_num IS NOT NULL) AS tail_num,
       arg_max(cancellation_code, (event_time, update_id)) FILTER (WHERE st = 'CANCELLED') AS cancellation_code,
       CAST(count(*) AS BIGINT) AS messages
FROM n GROUP BY carrier, flight_num, flight_date, origin
