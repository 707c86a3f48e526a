-- missing value counts
SELECT 'listing_id' AS column_name, 0 AS position, count(*) FILTER (WHERE listing_id IS NULL)::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE listing_id IS NULL) / count(*), 2) AS missing_pct FROM car_listings
UNION ALL
SELECT 'scraped_at' AS column_name, 1 AS position, count(*) FILTER (WHERE scraped_at IS NULL)::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE scraped_at IS NULL) / count(*), 2) AS missing_pct FROM car_listings
UNION ALL
SELECT 'posted_at' AS column_name, 2 AS position, count(*) FILTER (WHERE posted_at IS NULL)::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE posted_at IS NULL) / count(*), 2) AS missing_pct FROM car_listings
UNION ALL
SELECT 'brand' AS column_name, 3 AS position, count(*) FILTER (WHERE brand IS NULL)::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE brand IS NULL) / count(*), 2) AS missing_pct FROM car_listings
UNION ALL
SELECT 'model' AS column_name, 4 AS position, count(*) FILTER (WHERE model IS NULL)::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE model IS NULL) / count(*), 2) AS missing_pct FROM car_listings
UNION ALL
SELECT 'year' AS column_name, 5 AS position, count(*) FILTER (WHERE year IS NULL)::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE year IS NULL) / count(*), 2) AS missing_pct FROM car_listings
UNION ALL
SELECT 'mileage_km' AS column_name, 6 AS position, count(*) FILTER (WHERE (mileage_km IS NULL OR isnan(mileage_km)))::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE (mileage_km IS NULL OR isnan(mileage_km))) / count(*), 2) AS missing_pct FROM car_listings
UNION ALL
SELECT 'fuel_type' AS column_name, 7 AS position, count(*) FILTER (WHERE fuel_type IS NULL)::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE fuel_type IS NULL) / count(*), 2) AS missing_pct FROM car_listings
UNION ALL
SELECT 'engine_cc' AS column_name, 8 AS position, count(*) FILTER (WHERE (engine_cc IS NULL OR isnan(engine_cc)))::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE (engine_cc IS NULL OR isnan(engine_cc))) / count(*), 2) AS missing_pct FROM car_listings
UNION ALL
SELECT 'transmission' AS column_name, 9 AS position, count(*) FILTER (WHERE transmission IS NULL)::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE transmission IS NULL) / count(*), 2) AS missing_pct FROM car_listings
UNION ALL
SELECT 'price_m' AS column_name, 10 AS position, count(*) FILTER (WHERE (price_m IS NULL OR isnan(price_m)))::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE (price_m IS NULL OR isnan(price_m))) / count(*), 2) AS missing_pct FROM car_listings
