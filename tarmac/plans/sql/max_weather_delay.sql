-- Longest weather delay in January to March of any year.
SELECT max(WeatherDelay) AS max_weather_delay FROM flights WHERE Month BETWEEN 1 AND 3
