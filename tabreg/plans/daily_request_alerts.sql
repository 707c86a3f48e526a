-- daily request alerts
WITH t AS (SELECT coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(brand, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS brand, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(model, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS model FROM car_listings),
c AS (SELECT brand, model, count(*) AS n FROM t GROUP BY 1, 2),
pairs AS (SELECT brand, model FROM c WHERE n > 3),
b AS (
  SELECT quantile_cont(year::DOUBLE, 0.01) AS y_lo, quantile_cont(year::DOUBLE, 0.99) AS y_hi,
         quantile_cont(mileage_km, 0.01) FILTER (WHERE NOT isnan(mileage_km)) AS m_lo, quantile_cont(mileage_km, 0.99) FILTER (WHERE NOT isnan(mileage_km)) AS m_hi,
         quantile_cont(engine_cc, 0.01) FILTER (WHERE NOT isnan(engine_cc)) AS e_lo, quantile_cont(engine_cc, 0.99) FILTER (WHERE NOT isnan(engine_cc)) AS e_hi
  FROM car_listings
), r AS (SELECT DISTINCT ON (request_id) * FROM price_requests), f AS (
  SELECT r.*, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(r.brand, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS cb, coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(r.model, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END || lower(r[2:])), ''), 'Nan') AS cm,
    NOT (coalesce(year BETWEEN 1950 AND 2027, false) AND coalesce(mileage_km >= 0, false) AND coalesce(engine_cc >= 50, false)) AS invalid,
    coalesce(year < y_lo OR year > y_hi, false) OR coalesce(NOT isnan(mileage_km) AND (mileage_km < m_lo OR mileage_km > m_hi), false)
      OR coalesce(NOT isnan(engine_cc) AND (engine_cc < e_lo OR engine_cc > e_hi), false) AS unusual
  FROM r, b
)
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE invalid)::BIGINT AS invalid, count(*) FILTER (WHERE unusual)::BIGINT AS unusual,
  count(*) FILTER (WHERE (cb, cm) NOT IN (SELECT (brand, model) FROM pairs))::BIGINT AS unseen_pair,
  count(*) FILTER (WHERE received_at > submitted_at + INTERVAL 1 HOUR)::BIGINT AS late
FROM f GROUP BY 1
