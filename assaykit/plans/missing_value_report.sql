-- Columns of the raw table with NULL or NaN values, most gaps first, ties by stored position.
WITH raw AS (SELECT * RENAME (ic50_mm AS IC50, cc50_mm AS CC50) FROM compounds),
typed AS (SELECT COLUMNS(*)::VARCHAR FROM raw),
long AS (SELECT * FROM typed UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))),
miss AS (SELECT "column", count(*) FILTER (WHERE v IS NULL OR v ILIKE '%nan') AS missing FROM long GROUP BY "column"),
pos AS (
    SELECT CASE column_name WHEN 'ic50_mm' THEN 'IC50' WHEN 'cc50_mm' THEN 'CC50' ELSE column_name END AS "column",
        (ordinal_position - 1)::INT AS position
    FROM information_schema.columns WHERE table_name = 'compounds'
)
SELECT "column", position, missing::BIGINT AS missing, row_number() OVER (ORDER BY missing DESC, position)::INT AS rank
FROM miss JOIN pos USING ("column") WHERE missing > 0
