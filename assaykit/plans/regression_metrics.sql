-- Hold-out error metrics per regression task and model (each prediction_id once).
WITH uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS rn FROM holdout_predictions
    ) WHERE rn = 1
), tagged AS (
    SELECT *, coalesce(actual IS NOT NULL AND predicted IS NOT NULL AND NOT (predicted::VARCHAR ILIKE '%nan'), false) AS used
    FROM uniq WHERE task IN ('ic50_regression', 'cc50_regression', 'si_regression')
), g AS (
    SELECT task, model,
        count(*) FILTER (WHERE used) AS n_used,
        count(*) FILTER (WHERE NOT used) AS n_skipped,
        avg(abs(actual - predicted)) FILTER (WHERE used) AS mae,
        avg((actual - predicted) * (actual - predicted)) FILTER (WHERE used) AS mse,
        sum((actual - predicted) * (actual - predicted)) FILTER (WHERE used) AS sse,
        var_pop(actual) FILTER (WHERE used) * count(*) FILTER (WHERE used) AS sst
    FROM tagged GROUP BY task, model
)
SELECT task, model, n_used::BIGINT AS rows, n_skipped::BIGINT AS skipped, mae, mse, sqrt(mse) AS rmse,
    CASE WHEN n_used = 0 THEN NULL WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM g
