-- Pearson r of each descriptor with each raw and log target after profile cleaning (NULL for constants).
WITH num AS (
    SELECT * EXCLUDE (compound_id, ic50_mm, cc50_mm, SI),
        CASE WHEN ic50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE ic50_mm END AS IC50,
        CASE WHEN cc50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE cc50_mm END AS CC50,
        CASE WHEN SI::VARCHAR ILIKE '%nan' THEN NULL ELSE SI END AS SI
    FROM compounds
), complete AS (
    SELECT * FROM num WHERE COLUMNS(*) IS NOT NULL AND NOT (COLUMNS(*)::VARCHAR ILIKE '%nan')
), t1 AS (
    SELECT * FROM complete WHERE IC50 <= (SELECT quantile_cont(IC50, 0.99) FROM complete)
), t2 AS (
    SELECT * FROM t1 WHERE CC50 <= (SELECT quantile_cont(CC50, 0.99) FROM t1)
), t3 AS (
    SELECT * FROM t2 WHERE SI <= (SELECT quantile_cont(SI, 0.99) FROM t2)
), t4 AS (
    SELECT * REPLACE (CASE WHEN IC50 <> 0 THEN CC50 / IC50 END AS SI) FROM t3 WHERE IC50 < 1000
), profile AS (
    SELECT *, ln(1 + IC50) AS log_IC50, ln(1 + CC50) AS log_CC50, ln(1 + SI) AS log_SI FROM t4 WHERE SI < 1000
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS rk FROM profile
), feats AS (
    UNPIVOT (SELECT rk, COLUMNS(lambda c: c NOT IN ('row_id', 'rk', 'IC50', 'CC50', 'SI', 'log_IC50', 'log_CC50', 'log_SI'))::DOUBLE
        FROM ranked) ON COLUMNS(* EXCLUDE (rk)) INTO NAME feature VALUE x
), tgts AS (
    UNPIVOT (SELECT IC50, CC50, SI, log_IC50, log_CC50, log_SI, rk FROM ranked)
    ON IC50, CC50, SI, log_IC50, log_CC50, log_SI INTO NAME target VALUE y
)
SELECT target, feature, CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(y, x) END AS r
FROM feats JOIN tgts USING (rk) GROUP BY target, feature
