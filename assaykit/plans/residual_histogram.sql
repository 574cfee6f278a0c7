-- Thirty equal-width bins of hold-out residuals per regression task and model, empty bins included.
WITH uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS rn FROM holdout_predictions
    ) WHERE rn = 1
), r AS (
    SELECT task, model, actual - predicted AS v FROM uniq
    WHERE task IN ('ic50_regression', 'cc50_regression', 'si_regression')
      AND actual IS NOT NULL AND predicted IS NOT NULL AND NOT (predicted::VARCHAR ILIKE '%nan')
), rng AS (
    SELECT task, model,
        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM r GROUP BY task, model
), b AS (
    SELECT r.task, r.model, r.v, lo, (hi - lo) / 30 AS w,
        least(greatest(floor((r.v - lo) / ((hi - lo) / 30))::INT, 0), 29) AS g
    FROM r JOIN rng USING (task, model)
), fixed AS (
    SELECT task, model,
        CASE WHEN v < lo + g * w AND g > 0 THEN g - 1
             WHEN v >= lo + (g + 1) * w AND g < 29 THEN g + 1 ELSE g END AS bin
    FROM b
), counts AS (SELECT task, model, bin, count(*) AS n FROM fixed GROUP BY ALL)
SELECT rng.task, rng.model, s.bin::INT AS bin, lo + s.bin * ((hi - lo) / 30) AS lower,
    lo + (s.bin + 1) * ((hi - lo) / 30) AS upper, coalesce(n, 0)::BIGINT AS rows
FROM rng CROSS JOIN range(30) s(bin) LEFT JOIN counts c ON c.task = rng.task AND c.model = rng.model AND c.bin = s.bin
