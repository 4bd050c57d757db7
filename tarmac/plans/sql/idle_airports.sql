-- Airport rows no flight departs from or arrives at.
SELECT a.iata, a.airport FROM airports a
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.Origin = a.iata OR f.Dest = a.iata)
