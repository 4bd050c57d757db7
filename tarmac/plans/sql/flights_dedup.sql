-- Distinct flight rows.
SELECT DISTINCT * FROM flights
