-- validate requests
WITH r AS (SELECT DISTINCT ON (request_id) * FROM price_requests)
SELECT request_id, len(v) = 0 AS is_valid, v AS violations FROM (
  SELECT request_id, list_filter([
    CASE WHEN coalesce(year BETWEEN 1950 AND 2027, false) THEN NULL ELSE 'year' END,
    CASE WHEN coalesce(mileage_km >= 0, false) THEN NULL ELSE 'mileage_km' END,
    CASE WHEN coalesce(engine_cc >= 50, false) THEN NULL ELSE 'engine_cc' END], lambda x: x IS NOT NULL) AS v
  FROM r)
