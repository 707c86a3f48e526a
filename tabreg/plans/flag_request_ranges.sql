-- flag request ranges
WITH b AS (
  SELECT quantile_cont(year::DOUBLE, 0.01) AS y_lo, quantile_cont(year::DOUBLE, 0.99) AS y_hi,
         quantile_cont(mileage_km, 0.01) FILTER (WHERE NOT isnan(mileage_km)) AS m_lo, quantile_cont(mileage_km, 0.99) FILTER (WHERE NOT isnan(mileage_km)) AS m_hi,
         quantile_cont(engine_cc, 0.01) FILTER (WHERE NOT isnan(engine_cc)) AS e_lo, quantile_cont(engine_cc, 0.99) FILTER (WHERE NOT isnan(engine_cc)) AS e_hi
  FROM car_listings
), r AS (SELECT DISTINCT ON (request_id) * FROM price_requests), f AS (
  SELECT request_id,
    coalesce(year < y_lo OR year > y_hi, false) AS year_unusual,
    coalesce(NOT isnan(mileage_km) AND (mileage_km < m_lo OR mileage_km > m_hi), false) AS mileage_unusual,
    coalesce(NOT isnan(engine_cc) AND (engine_cc < e_lo OR engine_cc > e_hi), false) AS engine_unusual
  FROM r, b)
SELECT *, (year_unusual::INT + mileage_unusual::INT + engine_unusual::INT) AS n_flags FROM f
