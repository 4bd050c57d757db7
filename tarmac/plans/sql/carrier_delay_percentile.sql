-- Exact, interpolated 95th percentile of carrier delay.
SELECT CAST(quantile_cont(CarrierDelay, 0.95) AS DOUBLE) AS carrier_delay_p95 FROM flights
