-- Monthly cancellations by reason code.
SELECT Year, Month, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'A') AS BIGINT) AS code_a,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'B') AS BIGINT) AS code_b,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'C') AS BIGINT) AS code_c,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'D') AS BIGINT) AS code_d,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND (CancellationCode IS NULL
            OR CancellationCode NOT IN ('A', 'B', 'C', 'D'))) AS BIGINT) AS code_other
FROM flights WHERE Month IS NOT NULL GROUP BY Year, Month
