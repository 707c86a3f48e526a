-- quantile bounds
SELECT 'year' AS column_name, count(v)::BIGINT AS n, quantile_cont(v, 0.01) AS lower, quantile_cont(v, 0.99) AS upper FROM (SELECT CAST(year AS DOUBLE) AS v FROM car_listings) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL
SELECT 'mileage_km' AS column_name, count(v)::BIGINT AS n, quantile_cont(v, 0.01) AS lower, quantile_cont(v, 0.99) AS upper FROM (SELECT CAST(mileage_km AS DOUBLE) AS v FROM car_listings) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL
SELECT 'engine_cc' AS column_name, count(v)::BIGINT AS n, quantile_cont(v, 0.01) AS lower, quantile_cont(v, 0.99) AS upper FROM (SELECT CAST(engine_cc AS DOUBLE) AS v FROM car_listings) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL
SELECT 'price_m' AS column_name, count(v)::BIGINT AS n, quantile_cont(v, 0.01) AS lower, quantile_cont(v, 0.99) AS upper FROM (SELECT CAST(price_m AS DOUBLE) AS v FROM car_listings) WHERE v IS NOT NULL AND NOT isnan(v)
