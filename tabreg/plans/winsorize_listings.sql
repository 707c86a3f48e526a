-- winsorize listings
WITH b AS (
  SELECT quantile_cont(price_m, 0.01) FILTER (WHERE NOT isnan(price_m)) AS p_lo, quantile_cont(price_m, 0.99) FILTER (WHERE NOT isnan(price_m)) AS p_hi,
         quantile_cont(mileage_km, 0.01) FILTER (WHERE NOT isnan(mileage_km)) AS m_lo, quantile_cont(mileage_km, 0.99) FILTER (WHERE NOT isnan(mileage_km)) AS m_hi,
         quantile_cont(engine_cc, 0.01) FILTER (WHERE NOT isnan(engine_cc)) AS e_lo, quantile_cont(engine_cc, 0.99) FILTER (WHERE NOT isnan(engine_cc)) AS e_hi
  FROM car_listings
)
SELECT listing_id, scraped_at, posted_at, brand, model, year,
       CASE WHEN mileage_km IS NULL OR isnan(mileage_km) THEN mileage_km WHEN mileage_km < m_lo THEN m_lo WHEN mileage_km > m_hi THEN m_hi ELSE mileage_km END AS mileage_km,
       fuel_type,
       CASE WHEN engine_cc IS NULL OR isnan(engine_cc) THEN engine_cc WHEN engine_cc < e_lo THEN e_lo WHEN engine_cc > e_hi THEN e_hi ELSE engine_cc END AS engine_cc,
       transmission,
       CASE WHEN price_m IS NULL OR isnan(price_m) THEN price_m WHEN price_m < p_lo THEN p_lo WHEN price_m > p_hi THEN p_hi ELSE price_m END AS price_m
FROM car_listings, b
