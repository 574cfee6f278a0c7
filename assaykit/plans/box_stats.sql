-- Box-plot statistics of IC50, CC50 and SI over complete rows.
WITH num AS (
    SELECT * EXCLUDE (compound_id, ic50_mm, cc50_mm, SI),
        CASE WHEN ic50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE ic50_mm END AS IC50,
        CASE WHEN cc50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE cc50_mm END AS CC50,
        CASE WHEN SI::VARCHAR ILIKE '%nan' THEN NULL ELSE SI END AS SI
    FROM compounds
), complete AS (
    SELECT * FROM num WHERE COLUMNS(*) IS NOT NULL AND NOT (COLUMNS(*)::VARCHAR ILIKE '%nan')
), long AS (UNPIVOT (SELECT IC50, CC50, SI FROM complete) ON IC50, CC50, SI INTO NAME "column" VALUE v),
q AS (
    SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM long GROUP BY "column"
), w AS (
    SELECT "column", q1, median, q3, q3 - q1 AS iqr,
        min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
        count(*) AS rows
    FROM long JOIN q USING ("column") GROUP BY ALL
)
SELECT w."column", q1, median, q3, iqr, lower_whisker, upper_whisker,
    (SELECT count(*) FROM long l WHERE l."column" = w."column" AND (l.v < lower_whisker OR l.v > upper_whisker))::BIGINT AS outliers,
    rows::BIGINT AS rows
FROM w
