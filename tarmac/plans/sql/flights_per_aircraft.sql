-- Flights per tail number; the NULL tail forms one row with count 0.
SELECT TailNum, CAST(count(TailNum) AS BIGINT) AS count
FROM flights
GROUP BY TailNum
ORDER BY count DESC, TailNum ASC NULLS FIRST
