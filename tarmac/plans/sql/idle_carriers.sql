-- Carriers whose code is on no flight; a NULL code never matches.
SELECT c.Description
FROM carriers c
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.UniqueCarrier = c.Code)
