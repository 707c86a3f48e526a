-- split summary
WITH t AS (
  SELECT coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(brand, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS brand, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(model, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS model, price_m FROM car_listings
), c AS (SELECT brand, model, count(*) AS n FROM t GROUP BY 1, 2),
k AS (SELECT count(*) AS n FROM t JOIN c USING (brand, model) WHERE c.n > 3 AND price_m IS NOT NULL AND NOT isnan(price_m)),
s AS (SELECT n, ceil(0.3 * n) AS hold, ceil(0.5 * ceil(0.3 * n)) AS test FROM k)
SELECT 'train' AS split, (n - hold)::BIGINT AS n_rows, round(100.0 * (n - hold) / n, 1) AS pct FROM s
UNION ALL SELECT 'validation', (hold - test)::BIGINT, round(100.0 * (hold - test) / n, 1) FROM s
UNION ALL SELECT 'test', test::BIGINT, round(100.0 * test / n, 1) FROM s
