-- category first seen
SELECT * EXCLUDE (k), row_number() OVER (ORDER BY first_scraped_at, first_listing_id, value)::BIGINT AS appearance FROM (
  SELECT 'brand' AS column_name, value, min((scraped_at, listing_id)) AS k, k[1] AS first_scraped_at, k[2] AS first_listing_id, count(*)::BIGINT AS rows
  FROM (SELECT coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(brand, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value, scraped_at, listing_id FROM car_listings) GROUP BY value)
UNION ALL

SELECT * EXCLUDE (k), row_number() OVER (ORDER BY first_scraped_at, first_listing_id, value)::BIGINT AS appearance FROM (
  SELECT 'model' AS column_name, value, min((scraped_at, listing_id)) AS k, k[1] AS first_scraped_at, k[2] AS first_listing_id, count(*)::BIGINT AS rows
  FROM (SELECT coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(model, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value, scraped_at, listing_id FROM car_listings) GROUP BY value)
UNION ALL

SELECT * EXCLUDE (k), row_number() OVER (ORDER BY first_scraped_at, first_listing_id, value)::BIGINT AS appearance FROM (
  SELECT 'fuel_type' AS column_name, value, min((scraped_at, listing_id)) AS k, k[1] AS first_scraped_at, k[2] AS first_listing_id, count(*)::BIGINT AS rows
  FROM (SELECT coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(fuel_type, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value, scraped_at, listing_id FROM car_listings) GROUP BY value)
UNION ALL

SELECT * EXCLUDE (k), row_number() OVER (ORDER BY first_scraped_at, first_listing_id, value)::BIGINT AS appearance FROM (
  SELECT 'transmission' AS column_name, value, min((scraped_at, listing_id)) AS k, k[1] AS first_scraped_at, k[2] AS first_listing_id, count(*)::BIGINT AS rows
  FROM (SELECT coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(transmission, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value, scraped_at, listing_id FROM car_listings) GROUP BY value)
