-- Residual per used hold-out regression row with its model's joint range of actual and predicted values.
WITH uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS rn FROM holdout_predictions
    ) WHERE rn = 1
), used AS (
    SELECT * FROM uniq
    WHERE task IN ('ic50_regression', 'cc50_regression', 'si_regression')
      AND actual IS NOT NULL AND predicted IS NOT NULL AND NOT (predicted::VARCHAR ILIKE '%nan')
)
SELECT task, model, prediction_id, row_id, actual, predicted, actual - predicted AS residual,
    least(min(actual) OVER w, min(predicted) OVER w) AS range_lo,
    greatest(max(actual) OVER w, max(predicted) OVER w) AS range_hi
FROM used WINDOW w AS (PARTITION BY task, model)
