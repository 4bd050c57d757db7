-- Share of each delay cause in an origin's cause minutes.
WITH s AS (
  SELECT Origin, coalesce(sum(CarrierDelay), 0) AS c, coalesce(sum(WeatherDelay), 0) AS w,
         coalesce(sum(NASDelay), 0) AS n, coalesce(sum(SecurityDelay), 0) AS s,
         coalesce(sum(LateAircraftDelay), 0) AS l
  FROM flights WHERE Origin IS NOT NULL GROUP BY Origin
)
SELECT Origin, CAST(c + w + n + s + l AS BIGINT) AS total_minutes,
       CAST(c AS DOUBLE) / (c + w + n + s + l) AS carrier_share,
       CAST(w AS DOUBLE) / (c + w + n + s + l) AS weather_share,
       CAST(n AS DOUBLE) / (c + w + n + s + l) AS nas_share,
       CAST(s AS DOUBLE) / (c + w + n + s + l) AS security_share,
       CAST(l AS DOUBLE) / (c + w + n + s + l) AS late_aircraft_share
FROM s WHERE c + w + n + s + l > 0
