-- training log curves
WITH d AS (
  SELECT DISTINCT ON (run_id, metric_set, iteration) run_id, metric_set, iteration,
         CASE WHEN isnan(rmse) OR rmse::VARCHAR ILIKE '%nan' THEN NULL ELSE rmse END AS rmse, passed_ms
  FROM training_log
)
SELECT run_id, metric_set, iteration, rmse,
       min(rmse) OVER (PARTITION BY run_id, metric_set ORDER BY iteration ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
       passed_ms
FROM d
