-- category vocabulary
SELECT 'brand' AS column_name, (row_number() OVER (ORDER BY value) - 1)::INT AS position, value, false AS is_fallback FROM (SELECT DISTINCT coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(brand, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value FROM car_listings)
UNION ALL
SELECT 'fuel_type' AS column_name, (row_number() OVER (ORDER BY value) - 1)::INT AS position, value, false AS is_fallback FROM (SELECT DISTINCT coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(fuel_type, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value FROM car_listings)
UNION ALL
SELECT 'transmission' AS column_name, (row_number() OVER (ORDER BY value) - 1)::INT AS position, value, false AS is_fallback FROM (SELECT DISTINCT coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(transmission, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value FROM car_listings)
