-- Flight number and destination of every security-cancelled row.
SELECT FlightNum, Dest FROM flights WHERE CancellationCode = 'D'
