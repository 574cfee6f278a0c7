-- Confusion counts per classification task and model, all four cells.
WITH uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS rn FROM holdout_predictions
    ) WHERE rn = 1
), used AS (
    SELECT task, model, actual::INT AS actual, predicted::INT AS predicted FROM uniq
    WHERE task IN ('ic50_above_median', 'cc50_above_median', 'si_above_median', 'si_above_8')
      AND actual IS NOT NULL AND predicted IS NOT NULL AND NOT (predicted::VARCHAR ILIKE '%nan')
), groups AS (SELECT DISTINCT task, model FROM used),
cells AS (SELECT * FROM groups, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(actual, predicted))
SELECT c.task, c.model, c.actual, c.predicted, count(u.task)::BIGINT AS rows
FROM cells c LEFT JOIN used u USING (task, model, actual, predicted)
GROUP BY c.task, c.model, c.actual, c.predicted
