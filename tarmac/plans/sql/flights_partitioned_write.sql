-- Every flight row, repeats kept.
SELECT * FROM flights
