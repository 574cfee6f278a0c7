-- Rows removed by each rule of the three cleanings.
WITH num AS (
    SELECT * EXCLUDE (compound_id, ic50_mm, cc50_mm, SI),
        CASE WHEN ic50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE ic50_mm END AS IC50,
        CASE WHEN cc50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE cc50_mm END AS CC50,
        CASE WHEN SI::VARCHAR ILIKE '%nan' THEN NULL ELSE SI END AS SI
    FROM compounds
), p0 AS (
    SELECT IC50, CC50, SI, CASE WHEN IC50 <> 0 THEN CC50 / IC50 END AS ratio,
        MolWt >= 0 AND LabuteASA >= 0 AND TPSA >= 0 AND NumRotatableBonds >= 0 AS rooted
    FROM num WHERE COLUMNS(*) IS NOT NULL AND NOT (COLUMNS(*)::VARCHAR ILIKE '%nan')
), c AS (SELECT * FROM p0 WHERE rooted),
p1 AS (SELECT * FROM p0 WHERE IC50 <= (SELECT quantile_cont(IC50, 0.99) FROM p0)),
p2 AS (SELECT * FROM p1 WHERE CC50 <= (SELECT quantile_cont(CC50, 0.99) FROM p1)),
p3 AS (SELECT * FROM p2 WHERE SI <= (SELECT quantile_cont(SI, 0.99) FROM p2)),
kept(cleaning, step, rule, n) AS (
    SELECT x.cleaning, 0, '', count(*) FROM compounds, (VALUES ('standard'), ('strict'), ('profile')) x(cleaning) GROUP BY x.cleaning
    UNION ALL SELECT 'standard', 1, 'complete', count(*) FROM c
    UNION ALL SELECT 'standard', 2, 'IC50 < 1001', count(*) FROM c WHERE IC50 < 1001
    UNION ALL SELECT 'standard', 3, 'SI < 1001', count(*) FROM c WHERE IC50 < 1001 AND ratio < 1001
    UNION ALL SELECT 'strict', 1, 'complete', count(*) FROM c
    UNION ALL SELECT 'strict', 2, 'IC50 < 400', count(*) FROM c WHERE IC50 < 400
    UNION ALL SELECT 'strict', 3, 'CC50 < 1500', count(*) FROM c WHERE IC50 < 400 AND CC50 < 1500
    UNION ALL SELECT 'strict', 4, 'SI < 60', count(*) FROM c WHERE IC50 < 400 AND CC50 < 1500 AND ratio < 60
    UNION ALL SELECT 'profile', 1, 'complete', count(*) FROM p0
    UNION ALL SELECT 'profile', 2, 'IC50 <= q99', count(*) FROM p1
    UNION ALL SELECT 'profile', 3, 'CC50 <= q99', count(*) FROM p2
    UNION ALL SELECT 'profile', 4, 'SI <= q99', count(*) FROM p3
    UNION ALL SELECT 'profile', 5, 'IC50 < 1000', count(*) FROM p3 WHERE IC50 < 1000
    UNION ALL SELECT 'profile', 6, 'SI < 1000', count(*) FROM p3 WHERE IC50 < 1000 AND ratio < 1000
)
SELECT a.cleaning, a.step::INT AS step, a.rule, b.n::BIGINT AS rows_in, (b.n - a.n)::BIGINT AS removed, a.n::BIGINT AS rows_left
FROM kept a JOIN kept b ON a.cleaning = b.cleaning AND b.step = a.step - 1
