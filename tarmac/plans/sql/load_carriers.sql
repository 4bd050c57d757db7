-- The carrier dimension as delivered.
SELECT * FROM carriers
