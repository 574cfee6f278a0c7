-- Thirty equal-width bins of the raw and log targets after profile cleaning, empty bins included.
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
), rng AS (
    SELECT "column", CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM long GROUP BY "column"
), b AS (
    SELECT "column", v, lo, (hi - lo) / 30 AS w, least(greatest(floor((v - lo) / ((hi - lo) / 30))::INT, 0), 29) AS g
    FROM long JOIN rng USING ("column")
), fixed AS (
    SELECT "column", CASE WHEN v < lo + g * w AND g > 0 THEN g - 1 WHEN v >= lo + (g + 1) * w AND g < 29 THEN g + 1 ELSE g END AS bin
    FROM b
), counts AS (SELECT "column", bin, count(*) AS n FROM fixed GROUP BY ALL)
SELECT rng."column", s.bin::INT AS bin, lo + s.bin * ((hi - lo) / 30) AS lower, lo + (s.bin + 1) * ((hi - lo) / 30) AS upper,
    coalesce(n, 0)::BIGINT AS rows
FROM rng CROSS JOIN range(30) s(bin) LEFT JOIN counts c ON c."column" = rng."column" AND c.bin = s.bin
