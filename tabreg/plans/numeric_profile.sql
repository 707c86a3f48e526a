-- numeric profile
SELECT 'price_m' AS column_name, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99, max(v) AS max FROM (SELECT price_m AS v FROM car_listings) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL
SELECT 'mileage_km' AS column_name, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99, max(v) AS max FROM (SELECT mileage_km AS v FROM car_listings) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL
SELECT 'engine_cc' AS column_name, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99, max(v) AS max FROM (SELECT engine_cc AS v FROM car_listings) WHERE v IS NOT NULL AND NOT isnan(v)
