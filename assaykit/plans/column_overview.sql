-- Position, name, Spark SQL type name and non-missing count of every stored column, with the row count.
WITH raw AS (SELECT * RENAME (ic50_mm AS IC50, cc50_mm AS CC50) FROM compounds),
typed AS (SELECT COLUMNS(*)::VARCHAR FROM raw),
long AS (SELECT * FROM typed UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))),
present AS (
    SELECT "column", count(*) FILTER (WHERE v IS NOT NULL AND NOT (v ILIKE '%nan')) AS non_missing, count(*) AS rows
    FROM long GROUP BY "column"
),
pos AS (
    SELECT CASE column_name WHEN 'ic50_mm' THEN 'IC50' WHEN 'cc50_mm' THEN 'CC50' ELSE column_name END AS "column",
        (ordinal_position - 1)::INT AS position,
        CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns WHERE table_name = 'compounds'
)
SELECT position, "column", data_type, non_missing::BIGINT AS non_missing, rows::BIGINT AS rows
FROM present JOIN pos USING ("column")
