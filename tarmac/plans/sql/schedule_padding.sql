-- Scheduled minus actual block time per route and carrier.
SELECT Origin, Dest, UniqueCarrier, CAST(count(*) AS BIGINT) AS legs,
       avg(CRSElapsedTime - ActualElapsedTime) AS mean_padding,
       avg(CASE WHEN ActualElapsedTime < CRSElapsedTime THEN 1.0 ELSE 0.0 END) AS early_share
FROM flights
WHERE Cancelled = 0 AND Diverted = 0 AND Origin IS NOT NULL AND Dest IS NOT NULL
  AND UniqueCarrier IS NOT NULL AND CRSElapsedTime IS NOT NULL AND ActualElapsedTime IS NOT NULL
GROUP BY Origin, Dest, UniqueCarrier
