-- Longest and mean weather delay and weather-delayed flights per month.
SELECT Year, Month, max(WeatherDelay) AS max_weather_delay, avg(WeatherDelay) AS mean_weather_delay,
       CAST(count(*) FILTER (WHERE WeatherDelay > 0) AS BIGINT) AS weather_delayed
FROM flights WHERE Month IS NOT NULL GROUP BY Year, Month
