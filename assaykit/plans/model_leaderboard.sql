-- One row per task and model: used and skipped rows, and the hold-out metrics of the task's kind.
WITH uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS rn FROM holdout_predictions
    ) WHERE rn = 1
), tagged AS (
    SELECT *, coalesce(actual IS NOT NULL AND predicted IS NOT NULL AND NOT (predicted::VARCHAR ILIKE '%nan'), false) AS used
    FROM uniq
), base AS (
    SELECT task, model, max(params) AS params,
        count(*) FILTER (WHERE used) AS n_used, count(*) FILTER (WHERE NOT used) AS n_skipped,
        sum((actual - predicted) * (actual - predicted)) FILTER (WHERE used) AS sse,
        var_pop(actual) FILTER (WHERE used) * count(*) FILTER (WHERE used) AS sst,
        avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) FILTER (WHERE used) AS acc
    FROM tagged GROUP BY task, model
), per_score AS (
    SELECT task, model, score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg
    FROM tagged WHERE used AND score IS NOT NULL AND NOT (score::VARCHAR ILIKE '%nan')
      AND task IN ('ic50_above_median', 'cc50_above_median', 'si_above_median', 'si_above_8')
    GROUP BY task, model, score
), pts AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
        sum(pos) OVER (PARTITION BY task, model) AS big_p, sum(neg) OVER (PARTITION BY task, model) AS big_n
    FROM per_score
    WINDOW w AS (PARTITION BY task, model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), curves AS (
    SELECT task, model,
        CASE WHEN max(big_p) > 0 AND max(big_n) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(big_p) * max(big_n)) END AS roc_auc,
        CASE WHEN max(big_p) > 0 THEN sum((pos / big_p) * (tp / (tp + fp))) END AS average_precision
    FROM pts GROUP BY task, model
)
SELECT b.task, b.model, b.params, b.n_used::BIGINT AS rows, b.n_skipped::BIGINT AS skipped,
    CASE WHEN b.task IN ('ic50_regression', 'cc50_regression', 'si_regression') AND b.n_used > 0 THEN
        CASE WHEN b.sst > 0 THEN 1 - b.sse / b.sst WHEN b.sse = 0 THEN 1.0 ELSE 0.0 END END AS r2,
    CASE WHEN b.task IN ('ic50_regression', 'cc50_regression', 'si_regression') AND b.n_used > 0 THEN sqrt(b.sse / b.n_used) END AS rmse,
    CASE WHEN b.task IN ('ic50_above_median', 'cc50_above_median', 'si_above_median', 'si_above_8') THEN b.acc END AS accuracy,
    CASE WHEN b.task IN ('ic50_above_median', 'cc50_above_median', 'si_above_median', 'si_above_8') THEN c.roc_auc END AS roc_auc,
    CASE WHEN b.task IN ('ic50_above_median', 'cc50_above_median', 'si_above_median', 'si_above_8') THEN c.average_precision END AS average_precision
FROM base b LEFT JOIN curves c USING (task, model)
