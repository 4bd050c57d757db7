-- Security cancellations per flight number and destination.
SELECT FlightNum, Dest, CAST(count(*) AS BIGINT) AS cancellations
FROM flights WHERE CancellationCode = 'D'
GROUP BY FlightNum, Dest
ORDER BY cancellations DESC, FlightNum NULLS FIRST, Dest NULLS FIRST
