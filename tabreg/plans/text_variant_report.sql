-- text variant report
SELECT 'brand' AS column_name, value, sum(cnt)::BIGINT AS rows, count(*)::BIGINT AS raw_spellings,
       arg_min(raw, (-cnt, raw)) AS top_spelling, max(cnt) / sum(cnt) AS top_share
FROM (SELECT raw, cnt, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(raw, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value FROM (SELECT brand AS raw, count(*) AS cnt FROM car_listings WHERE brand IS NOT NULL GROUP BY 1))
GROUP BY value
UNION ALL

SELECT 'model' AS column_name, value, sum(cnt)::BIGINT AS rows, count(*)::BIGINT AS raw_spellings,
       arg_min(raw, (-cnt, raw)) AS top_spelling, max(cnt) / sum(cnt) AS top_share
FROM (SELECT raw, cnt, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(raw, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value FROM (SELECT model AS raw, count(*) AS cnt FROM car_listings WHERE model IS NOT NULL GROUP BY 1))
GROUP BY value
UNION ALL

SELECT 'fuel_type' AS column_name, value, sum(cnt)::BIGINT AS rows, count(*)::BIGINT AS raw_spellings,
       arg_min(raw, (-cnt, raw)) AS top_spelling, max(cnt) / sum(cnt) AS top_share
FROM (SELECT raw, cnt, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(raw, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value FROM (SELECT fuel_type AS raw, count(*) AS cnt FROM car_listings WHERE fuel_type IS NOT NULL GROUP BY 1))
GROUP BY value
UNION ALL

SELECT 'transmission' AS column_name, value, sum(cnt)::BIGINT AS rows, count(*)::BIGINT AS raw_spellings,
       arg_min(raw, (-cnt, raw)) AS top_spelling, max(cnt) / sum(cnt) AS top_share
FROM (SELECT raw, cnt, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(raw, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS value FROM (SELECT transmission AS raw, count(*) AS cnt FROM car_listings WHERE transmission IS NOT NULL GROUP BY 1))
GROUP BY value
