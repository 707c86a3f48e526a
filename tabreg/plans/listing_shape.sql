-- listing shape
WITH t AS (
  SELECT coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(brand, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS brand, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(model, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS model FROM car_listings
), c AS (SELECT brand, model, count(*) AS n FROM t GROUP BY 1, 2)
SELECT 'raw' AS stage, (SELECT count(*) FROM car_listings)::BIGINT AS n_rows, 11 AS n_columns,
       ['listing_id','scraped_at','posted_at','brand','model','year','mileage_km','fuel_type','engine_cc','transmission','price_m'] AS column_names
UNION ALL
SELECT 'filtered', (SELECT coalesce(sum(n), 0) FROM c WHERE n > 3)::BIGINT, 11,
       ['listing_id','scraped_at','posted_at','brand','model','year','mileage_km','fuel_type','engine_cc','transmission','price_m']
