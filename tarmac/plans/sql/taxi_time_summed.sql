-- Mean TaxiIn as origin plus mean TaxiOut as destination, airports in both roles.
WITH o AS (SELECT Origin AS airport, avg(TaxiIn) AS m FROM flights WHERE Origin IS NOT NULL GROUP BY Origin),
     d AS (SELECT Dest AS airport, avg(TaxiOut) AS m FROM flights WHERE Dest IS NOT NULL GROUP BY Dest)
SELECT o.airport, o.m + d.m AS taxi
FROM o JOIN d ON o.airport = d.airport
ORDER BY taxi ASC NULLS FIRST, o.airport
