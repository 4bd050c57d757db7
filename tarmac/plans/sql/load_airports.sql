-- The airport dimension as delivered.
SELECT * FROM airports
