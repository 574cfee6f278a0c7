-- Descriptive statistics of every numeric column of the raw table, quartiles by linear interpolation.
WITH raw AS (SELECT * EXCLUDE (compound_id) RENAME (ic50_mm AS IC50, cc50_mm AS CC50) FROM compounds),
typed AS (SELECT COLUMNS(*)::DOUBLE FROM raw),
long AS (SELECT * FROM typed UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))),
ok AS (SELECT "column", CASE WHEN NOT (v::VARCHAR ILIKE '%nan') THEN v END AS v FROM long)
SELECT "column", count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM ok GROUP BY "column"
