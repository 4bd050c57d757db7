-- Flights with carrier name and origin and destination airport names and cities.
WITH n AS (SELECT Code, min(Description) AS carrier_name FROM carriers GROUP BY Code),
p AS (SELECT iata, arg_min(airport, (airport, city)) AS name, arg_min(city, (airport, city)) AS city
      FROM airports GROUP BY iata)
SELECT f.*, n.carrier_name, o.name AS origin_airport, o.city AS origin_city,
       d.name AS dest_airport, d.city AS dest_city
FROM flights f
LEFT JOIN n ON n.Code = f.UniqueCarrier
LEFT JOIN p o ON o.iata = f.Origin
LEFT JOIN p d ON d.iata = f.Dest
