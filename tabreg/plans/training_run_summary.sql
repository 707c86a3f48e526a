-- training run summary
WITH d AS (
  SELECT DISTINCT ON (run_id, metric_set, iteration) run_id, metric_set, iteration,
         CASE WHEN isnan(rmse) OR rmse::VARCHAR ILIKE '%nan' THEN NULL ELSE rmse END AS rmse
  FROM training_log
), raw AS (
  SELECT run_id, count(*) AS raw_rows, max(passed_ms) AS total_ms FROM training_log GROUP BY run_id
), per AS (
  SELECT run_id, count(*) AS distinct_rows,
         count(DISTINCT iteration) FILTER (WHERE metric_set = 'learn') AS logged_iterations,
         arg_max(rmse, iteration) FILTER (WHERE metric_set = 'learn') AS final_learn_rmse,
         min(rmse) FILTER (WHERE metric_set = 'test') AS best_test_rmse
  FROM d GROUP BY run_id
), best AS (
  SELECT run_id, min(iteration) AS best_test_iteration FROM d JOIN per USING (run_id)
  WHERE metric_set = 'test' AND rmse = best_test_rmse GROUP BY run_id
)
SELECT r.run_id, r.family, r.iterations,
       coalesce(per.logged_iterations, 0)::INT AS logged_iterations,
       coalesce(per.logged_iterations, 0) = r.iterations AS completed,
       per.final_learn_rmse, per.best_test_rmse, best.best_test_iteration::INT AS best_test_iteration,
       coalesce(raw.raw_rows > per.distinct_rows, false) AS restarted,
       raw.total_ms::BIGINT AS total_ms,
       CASE WHEN coalesce(per.logged_iterations, 0) > 0 THEN raw.total_ms / per.logged_iterations END AS ms_per_iteration
FROM training_runs r LEFT JOIN raw USING (run_id) LEFT JOIN per USING (run_id) LEFT JOIN best USING (run_id)
