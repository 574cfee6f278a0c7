-- Average precision: the sum over PR points of the recall step times the precision.
WITH uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS rn FROM holdout_predictions
    ) WHERE rn = 1
), used AS (
    SELECT task, model, actual, score FROM uniq
    WHERE task IN ('ic50_above_median', 'cc50_above_median', 'si_above_median', 'si_above_8')
      AND actual IS NOT NULL AND predicted IS NOT NULL AND NOT (predicted::VARCHAR ILIKE '%nan')
      AND score IS NOT NULL AND NOT (score::VARCHAR ILIKE '%nan')
), per_score AS (
    SELECT task, model, score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg
    FROM used GROUP BY task, model, score
), pts AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
        sum(pos) OVER (PARTITION BY task, model) AS big_p, sum(neg) OVER (PARTITION BY task, model) AS big_n,
        row_number() OVER (PARTITION BY task, model ORDER BY score DESC) AS point
    FROM per_score
    WINDOW w AS (PARTITION BY task, model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT task, model,
    CASE WHEN max(big_p) > 0 THEN sum((pos / big_p) * (tp / (tp + fp))) END AS average_precision
FROM pts GROUP BY task, model
