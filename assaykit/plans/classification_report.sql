-- Per-class precision, recall, F1 and support, accuracy, macro and weighted averages (0 / 0 gives 0).
WITH uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS rn FROM holdout_predictions
    ) WHERE rn = 1
), used AS (
    SELECT task, model, actual::INT AS a, predicted::INT AS p FROM uniq
    WHERE task IN ('ic50_above_median', 'cc50_above_median', 'si_above_median', 'si_above_8')
      AND actual IS NOT NULL AND predicted IS NOT NULL AND NOT (predicted::VARCHAR ILIKE '%nan')
), c AS (
    SELECT task, model,
        count(*) FILTER (WHERE a = 0 AND p = 0) AS c00, count(*) FILTER (WHERE a = 0 AND p = 1) AS c01,
        count(*) FILTER (WHERE a = 1 AND p = 0) AS c10, count(*) FILTER (WHERE a = 1 AND p = 1) AS c11
    FROM used GROUP BY task, model
), m AS (
    SELECT task, model, c00 + c01 + c10 + c11 AS total,
        CASE WHEN c00 + c10 > 0 THEN c00 / (c00 + c10) ELSE 0 END AS p0,
        CASE WHEN c00 + c01 > 0 THEN c00 / (c00 + c01) ELSE 0 END AS r0,
        CASE WHEN c11 + c01 > 0 THEN c11 / (c11 + c01) ELSE 0 END AS p1,
        CASE WHEN c11 + c10 > 0 THEN c11 / (c11 + c10) ELSE 0 END AS r1,
        c00 + c01 AS s0, c10 + c11 AS s1, c00 + c11 AS correct
    FROM c
), f AS (
    SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
        CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1
    FROM m
)
SELECT task, model, '0' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT task, model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT task, model, 'accuracy', NULL, NULL, CASE WHEN total > 0 THEN correct / total ELSE 0 END, total FROM f
UNION ALL SELECT task, model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT task, model, 'weighted avg',
    CASE WHEN total > 0 THEN (p0 * s0 + p1 * s1) / total ELSE 0 END,
    CASE WHEN total > 0 THEN (r0 * s0 + r1 * s1) / total ELSE 0 END,
    CASE WHEN total > 0 THEN (f0 * s0 + f1 * s1) / total ELSE 0 END, total FROM f
