-- Rows breaking each validity rule.
WITH f AS (
  SELECT *,
    Month IS NULL OR try(make_date(Year, Month, DayofMonth)) IS NULL AS invalid_date,
    UniqueCarrier IS NULL OR UniqueCarrier NOT IN (SELECT Code FROM carriers WHERE Code IS NOT NULL) AS unknown_carrier,
    Origin IS NULL OR Origin NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL) AS unknown_origin,
    Dest IS NULL OR Dest NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL) AS unknown_dest,
    TailNum IS NULL OR TailNum = '' AS missing_tail,
    coalesce(Cancelled = 0 AND Diverted = 0 AND ActualElapsedTime <> AirTime + TaxiIn + TaxiOut, false) AS elapsed_mismatch,
    Cancelled = 1 AND (CancellationCode IS NULL OR CancellationCode = '') AS cancelled_without_code,
    coalesce(CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay <> ArrDelay, false) AS cause_mismatch
  FROM flights
), t AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE invalid_date) AS invalid_date,
    count(*) FILTER (WHERE unknown_carrier) AS unknown_carrier,
    count(*) FILTER (WHERE unknown_origin) AS unknown_origin,
    count(*) FILTER (WHERE unknown_dest) AS unknown_dest,
    count(*) FILTER (WHERE missing_tail) AS missing_tail,
    count(*) FILTER (WHERE elapsed_mismatch) AS elapsed_mismatch,
    count(*) FILTER (WHERE cancelled_without_code) AS cancelled_without_code,
    count(*) FILTER (WHERE cause_mismatch) AS cause_mismatch,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flights)) AS repeated_row
  FROM f
)
SELECT rule, CAST(violations AS BIGINT) AS violations, CAST(rows AS BIGINT) AS rows
FROM t UNPIVOT (violations FOR rule IN (invalid_date, unknown_carrier, unknown_origin, unknown_dest,
  missing_tail, elapsed_mismatch, cancelled_without_code, cause_mismatch, repeated_row))
