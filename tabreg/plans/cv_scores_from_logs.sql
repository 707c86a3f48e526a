-- cv scores from logs
WITH d AS (
  SELECT DISTINCT ON (run_id, metric_set, iteration) run_id, iteration, rmse
  FROM training_log WHERE metric_set = 'test'
), final AS (
  SELECT run_id, arg_max(rmse, iteration) AS score FROM d GROUP BY run_id
), s AS (
  SELECT r.*, f.score FROM training_runs r JOIN final f USING (run_id)
  WHERE r.cv_fold IS NOT NULL AND r.has_test_set AND f.score IS NOT NULL AND NOT isnan(f.score) AND NOT f.score::VARCHAR ILIKE '%nan'
), a AS (
  SELECT family, label_column, iterations, depth, learning_rate, count(*)::BIGINT AS n_runs,
         count(DISTINCT cv_fold)::BIGINT AS n_folds, avg(score) AS mean_rmse, min(score) AS min_rmse
  FROM s GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY label_column ORDER BY mean_rmse, iterations, depth, learning_rate NULLS FIRST)::INT AS rank FROM a
