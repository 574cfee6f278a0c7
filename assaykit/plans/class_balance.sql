-- Class counts of the four labels of standard-cleaned rows, both classes for every label.
WITH num AS (
    SELECT * EXCLUDE (compound_id, ic50_mm, cc50_mm, SI),
        CASE WHEN ic50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE ic50_mm END AS IC50,
        CASE WHEN cc50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE cc50_mm END AS CC50,
        CASE WHEN SI::VARCHAR ILIKE '%nan' THEN NULL ELSE SI END AS SI
    FROM compounds
), complete AS (
    SELECT * FROM num WHERE COLUMNS(*) IS NOT NULL AND NOT (COLUMNS(*)::VARCHAR ILIKE '%nan')
), standard AS (
    SELECT * REPLACE (CASE WHEN IC50 <> 0 THEN CC50 / IC50 END AS SI) FROM complete
    WHERE MolWt >= 0 AND LabuteASA >= 0 AND TPSA >= 0 AND NumRotatableBonds >= 0
      AND NumHAcceptors <> -1 AND HeavyAtomCount <> -1 AND IC50 < 1001
), clean AS (SELECT * FROM standard WHERE SI < 1001), labels AS (
    SELECT (IC50 > (SELECT quantile_cont(IC50, 0.5) FROM clean))::INT AS ic50_above_median,
        (CC50 > (SELECT quantile_cont(CC50, 0.5) FROM clean))::INT AS cc50_above_median,
        (SI > (SELECT quantile_cont(SI, 0.5) FROM clean))::INT AS si_above_median,
        (SI > 8)::INT AS si_above_8
    FROM clean
), long AS (
    UNPIVOT labels ON ic50_above_median, cc50_above_median, si_above_median, si_above_8 INTO NAME label VALUE class
), grid AS (
    SELECT * FROM (VALUES ('ic50_above_median'), ('cc50_above_median'), ('si_above_median'), ('si_above_8')) l(label),
        (VALUES (0), (1)) c(class)
)
SELECT g.label, g.class::INT AS class, count(l.label)::BIGINT AS rows
FROM grid g LEFT JOIN long l ON l.label = g.label AND l.class = g.class GROUP BY g.label, g.class
