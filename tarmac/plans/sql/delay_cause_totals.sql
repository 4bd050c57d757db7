-- Monthly delay-cause minutes per carrier.
SELECT UniqueCarrier, Year, Month, CAST(count(CarrierDelay) AS BIGINT) AS late_flights,
       CAST(coalesce(sum(CarrierDelay), 0) AS BIGINT) AS carrier_min,
       CAST(coalesce(sum(WeatherDelay), 0) AS BIGINT) AS weather_min,
       CAST(coalesce(sum(NASDelay), 0) AS BIGINT) AS nas_min,
       CAST(coalesce(sum(SecurityDelay), 0) AS BIGINT) AS security_min,
       CAST(coalesce(sum(LateAircraftDelay), 0) AS BIGINT) AS late_aircraft_min
FROM flights WHERE UniqueCarrier IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL
GROUP BY UniqueCarrier, Year, Month
