-- Measurements beyond the box-plot whiskers of IC50, CC50 or SI.
WITH num AS (
    SELECT * EXCLUDE (compound_id, ic50_mm, cc50_mm, SI),
        CASE WHEN ic50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE ic50_mm END AS IC50,
        CASE WHEN cc50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE cc50_mm END AS CC50,
        CASE WHEN SI::VARCHAR ILIKE '%nan' THEN NULL ELSE SI END AS SI
    FROM compounds
), complete AS (
    SELECT * FROM num WHERE COLUMNS(*) IS NOT NULL AND NOT (COLUMNS(*)::VARCHAR ILIKE '%nan')
), long AS (UNPIVOT (SELECT row_id, IC50, CC50, SI FROM complete) ON IC50, CC50, SI INTO NAME "column" VALUE v),
q AS (SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM long GROUP BY "column"),
w AS (
    SELECT "column", min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lo, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS hi
    FROM long JOIN q USING ("column") GROUP BY "column"
)
SELECT row_id, "column", v AS value, CASE WHEN v < lo THEN 'low' ELSE 'high' END AS side
FROM long JOIN w USING ("column") WHERE v < lo OR v > hi
