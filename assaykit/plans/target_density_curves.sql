-- Gaussian kernel density of the profile targets on a 200-point grid (Scott bandwidth), with histogram scaling.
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
), long AS (
    UNPIVOT (SELECT IC50, CC50, SI, log_IC50, log_CC50, log_SI FROM profile)
    ON IC50, CC50, SI, log_IC50, log_CC50, log_SI INTO NAME "column" VALUE v
), st AS (
    SELECT "column", count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi,
        stddev_samp(v) * pow(count(*)::DOUBLE, -0.2) AS h
    FROM long GROUP BY "column" HAVING max(v) > min(v)
), grid AS (
    SELECT "column", p.point, lo + p.point * (hi - lo) / 199 AS x, n, h, lo, hi FROM st CROSS JOIN range(200) p(point)
)
SELECT g."column", g.point::INT AS point, g.x,
    sum(exp(-0.5 * ((g.x - l.v) / g.h) ^ 2) / sqrt(2 * pi())) / (g.n * g.h) AS density,
    sum(exp(-0.5 * ((g.x - l.v) / g.h) ^ 2) / sqrt(2 * pi())) / (g.n * g.h) * g.n * (g.hi - g.lo) / 30 AS scaled
FROM grid g JOIN long l USING ("column") GROUP BY g."column", g.point, g.x, g.n, g.h, g.lo, g.hi
