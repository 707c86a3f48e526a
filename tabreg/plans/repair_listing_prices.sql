-- repair listing prices
WITH versions AS (
  SELECT DISTINCT listing_id, scraped_at, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(brand, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS brand, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(model, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS model, price_m
  FROM car_listings
), medians AS (
  SELECT brand, model, median(price_m) AS median_m
  FROM versions WHERE price_m > 0 AND isfinite(price_m)
  GROUP BY brand, model HAVING count(*) > 3
), tried AS (
  SELECT v.*, m.median_m, f.factor,
         row_number() OVER (PARTITION BY listing_id, scraped_at ORDER BY abs(ln(price_m * f.factor / median_m)), f.place) AS nth
  FROM versions v JOIN medians m USING (brand, model)
  CROSS JOIN (VALUES (1, 1.0::DOUBLE), (2, 0.000001::DOUBLE), (3, 0.001::DOUBLE), (4, 1000.0::DOUBLE)) f(place, factor)
  WHERE v.price_m > 0 AND isfinite(v.price_m)
)
SELECT v.listing_id, v.scraped_at, v.price_m, m.median_m, t.factor, v.price_m * t.factor AS repaired_m
FROM versions v LEFT JOIN medians m USING (brand, model)
LEFT JOIN tried t ON t.listing_id = v.listing_id AND t.scraped_at = v.scraped_at AND t.nth = 1
