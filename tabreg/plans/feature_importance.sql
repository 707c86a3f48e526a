-- feature importance
WITH f AS (
  SELECT bundle_id, unnest(features, recursive := true) FROM model_bundles
), n AS (SELECT DISTINCT * FROM model_nodes), g AS (
  SELECT bundle_id, feature, sum(tree_weight * gain) AS g FROM n WHERE feature IS NOT NULL GROUP BY ALL
), t AS (SELECT bundle_id, sum(g) AS t FROM g GROUP BY ALL), j AS (
  SELECT f.bundle_id, f.name AS feature, f.position, coalesce(g.g / nullif(t.t, 0), 0.0) AS importance
  FROM f LEFT JOIN g ON g.bundle_id = f.bundle_id AND g.feature = f.name LEFT JOIN t ON t.bundle_id = f.bundle_id
)
SELECT *, row_number() OVER (PARTITION BY bundle_id ORDER BY importance DESC, position)::INT AS rank FROM j
