-- Cancellation rate per flying carrier with its name.
WITH p AS (
  SELECT UniqueCarrier, CAST(count(*) AS BIGINT) AS flights,
         CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled
  FROM flights WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier
), n AS (SELECT Code, min(Description) AS carrier_name FROM carriers GROUP BY Code)
SELECT p.UniqueCarrier, n.carrier_name, p.flights, p.cancelled, CAST(p.cancelled AS DOUBLE) / p.flights AS rate
FROM p LEFT JOIN n ON n.Code = p.UniqueCarrier
ORDER BY rate DESC, p.UniqueCarrier
