-- Exact distinct aircraft per carrier.
SELECT UniqueCarrier,
       CAST(count(DISTINCT CASE WHEN TailNum <> '' THEN TailNum END) AS BIGINT) AS tails,
       CAST(count(*) AS BIGINT) AS flights
FROM flights WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier
