-- Per origin: mean departure delay by scheduled hour and by month (the airport's
-- mean where an hour or month has none) and delay-cause shares.
WITH f AS (
  SELECT *, (CRSDepTime // 100) % 24 AS hr FROM flights WHERE Origin IS NOT NULL
), a AS (
  SELECT Origin AS airport, CAST(count(*) AS BIGINT) AS flights, avg(DepDelay) AS mean_dep_delay,
    avg(DepDelay) FILTER (WHERE hr = 0) AS h0, avg(DepDelay) FILTER (WHERE hr = 1) AS h1, avg(DepDelay) FILTER (WHERE hr = 2) AS h2,
    avg(DepDelay) FILTER (WHERE hr = 3) AS h3, avg(DepDelay) FILTER (WHERE hr = 4) AS h4, avg(DepDelay) FILTER (WHERE hr = 5) AS h5,
    avg(DepDelay) FILTER (WHERE hr = 6) AS h6, avg(DepDelay) FILTER (WHERE hr = 7) AS h7, avg(DepDelay) FILTER (WHERE hr = 8) AS h8,
    avg(DepDelay) FILTER (WHERE hr = 9) AS h9, avg(DepDelay) FILTER (WHERE hr = 10) AS h10, avg(DepDelay) FILTER (WHERE hr = 11) AS h11,
    avg(DepDelay) FILTER (WHERE hr = 12) AS h12, avg(DepDelay) FILTER (WHERE hr = 13) AS h13, avg(DepDelay) FILTER (WHERE hr = 14) AS h14,
    avg(DepDelay) FILTER (WHERE hr = 15) AS h15, avg(DepDelay) FILTER (WHERE hr = 16) AS h16, avg(DepDelay) FILTER (WHERE hr = 17) AS h17,
    avg(DepDelay) FILTER (WHERE hr = 18) AS h18, avg(DepDelay) FILTER (WHERE hr = 19) AS h19, avg(DepDelay) FILTER (WHERE hr = 20) AS h20,
    avg(DepDelay) FILTER (WHERE hr = 21) AS h21, avg(DepDelay) FILTER (WHERE hr = 22) AS h22, avg(DepDelay) FILTER (WHERE hr = 23) AS h23,
    avg(DepDelay) FILTER (WHERE Month = 1) AS m1, avg(DepDelay) FILTER (WHERE Month = 2) AS m2,
    avg(DepDelay) FILTER (WHERE Month = 3) AS m3, avg(DepDelay) FILTER (WHERE Month = 4) AS m4,
    avg(DepDelay) FILTER (WHERE Month = 5) AS m5, avg(DepDelay) FILTER (WHERE Month = 6) AS m6,
    avg(DepDelay) FILTER (WHERE Month = 7) AS m7, avg(DepDelay) FILTER (WHERE Month = 8) AS m8,
    avg(DepDelay) FILTER (WHERE Month = 9) AS m9, avg(DepDelay) FILTER (WHERE Month = 10) AS m10,
    avg(DepDelay) FILTER (WHERE Month = 11) AS m11, avg(DepDelay) FILTER (WHERE Month = 12) AS m12,
    coalesce(sum(CarrierDelay), 0) AS c, coalesce(sum(WeatherDelay), 0) AS w, coalesce(sum(NASDelay), 0) AS n,
    coalesce(sum(SecurityDelay), 0) AS s, coalesce(sum(LateAircraftDelay), 0) AS l
  FROM f GROUP BY Origin
), z AS (SELECT *, coalesce(mean_dep_delay, 0.0) AS o, c + w + n + s + l AS t FROM a)
SELECT airport, flights, mean_dep_delay,
  coalesce(h0, o) AS hour_0, coalesce(h1, o) AS hour_1, coalesce(h2, o) AS hour_2, coalesce(h3, o) AS hour_3,
  coalesce(h4, o) AS hour_4, coalesce(h5, o) AS hour_5, coalesce(h6, o) AS hour_6, coalesce(h7, o) AS hour_7,
  coalesce(h8, o) AS hour_8, coalesce(h9, o) AS hour_9, coalesce(h10, o) AS hour_10, coalesce(h11, o) AS hour_11,
  coalesce(h12, o) AS hour_12, coalesce(h13, o) AS hour_13, coalesce(h14, o) AS hour_14, coalesce(h15, o) AS hour_15,
  coalesce(h16, o) AS hour_16, coalesce(h17, o) AS hour_17, coalesce(h18, o) AS hour_18, coalesce(h19, o) AS hour_19,
  coalesce(h20, o) AS hour_20, coalesce(h21, o) AS hour_21, coalesce(h22, o) AS hour_22, coalesce(h23, o) AS hour_23,
  coalesce(m1, o) AS month_1, coalesce(m2, o) AS month_2, coalesce(m3, o) AS month_3, coalesce(m4, o) AS month_4,
  coalesce(m5, o) AS month_5, coalesce(m6, o) AS month_6, coalesce(m7, o) AS month_7, coalesce(m8, o) AS month_8,
  coalesce(m9, o) AS month_9, coalesce(m10, o) AS month_10, coalesce(m11, o) AS month_11, coalesce(m12, o) AS month_12,
  coalesce(CAST(c AS DOUBLE) / nullif(t, 0), 0.0) AS share_CarrierDelay,
  coalesce(CAST(w AS DOUBLE) / nullif(t, 0), 0.0) AS share_WeatherDelay,
  coalesce(CAST(n AS DOUBLE) / nullif(t, 0), 0.0) AS share_NASDelay,
  coalesce(CAST(s AS DOUBLE) / nullif(t, 0), 0.0) AS share_SecurityDelay,
  coalesce(CAST(l AS DOUBLE) / nullif(t, 0), 0.0) AS share_LateAircraftDelay
FROM z
