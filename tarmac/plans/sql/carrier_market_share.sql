-- Carrier share of departures per origin.
WITH c AS (
  SELECT Origin, UniqueCarrier, count(*) AS departures FROM flights
  WHERE Origin IS NOT NULL AND UniqueCarrier IS NOT NULL GROUP BY Origin, UniqueCarrier
)
SELECT Origin, UniqueCarrier, CAST(departures AS BIGINT) AS departures,
       CAST(departures AS DOUBLE) / sum(departures) OVER (PARTITION BY Origin) AS share
FROM c
