-- price outlier listings
WITH b AS (
  SELECT quantile_cont(year::DOUBLE, 0.01) AS y_lo, quantile_cont(year::DOUBLE, 0.99) AS y_hi,
         quantile_cont(mileage_km, 0.01) FILTER (WHERE NOT isnan(mileage_km)) AS m_lo, quantile_cont(mileage_km, 0.99) FILTER (WHERE NOT isnan(mileage_km)) AS m_hi,
         quantile_cont(engine_cc, 0.01) FILTER (WHERE NOT isnan(engine_cc)) AS e_lo, quantile_cont(engine_cc, 0.99) FILTER (WHERE NOT isnan(engine_cc)) AS e_hi,
         quantile_cont(price_m, 0.01) FILTER (WHERE NOT isnan(price_m)) AS p_lo, quantile_cont(price_m, 0.99) FILTER (WHERE NOT isnan(price_m)) AS p_hi
  FROM car_listings
), v AS (
  SELECT DISTINCT listing_id, scraped_at, year, mileage_km, engine_cc, price_m FROM car_listings
), f AS (
  SELECT v.*,
    coalesce(year < y_lo OR year > y_hi, false) AS year_out,
    coalesce(NOT isnan(mileage_km) AND (mileage_km < m_lo OR mileage_km > m_hi), false) AS mileage_out,
    coalesce(NOT isnan(engine_cc) AND (engine_cc < e_lo OR engine_cc > e_hi), false) AS engine_out,
    coalesce(NOT isnan(price_m) AND (price_m < p_lo OR price_m > p_hi), false) AS price_out
  FROM v, b
)
SELECT *, (year_out::INT + mileage_out::INT + engine_out::INT + price_out::INT) AS n_out FROM f
WHERE year_out OR mileage_out OR engine_out OR price_out
