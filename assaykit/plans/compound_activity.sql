-- One activity record per compound from its distinct measurements.
WITH m AS (
    SELECT DISTINCT upper(trim(compound_id)) AS compound_id, row_id,
        CASE WHEN ic50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE ic50_mm END AS ic50,
        CASE WHEN cc50_mm::VARCHAR ILIKE '%nan' THEN NULL ELSE cc50_mm END AS cc50
    FROM compounds WHERE trim(compound_id) <> ''
), r AS (
    SELECT *, CASE WHEN ic50 <> 0 THEN cc50 / ic50 END AS si FROM m
), u AS (
    SELECT compound_id, coalesce(ic50 < 1001 AND si < 1001, false) AS ok, ic50, cc50, si FROM r
)
SELECT compound_id, count(*)::BIGINT AS measurements, (count(*) FILTER (WHERE ok))::BIGINT AS usable,
    median(ic50) FILTER (WHERE ok) AS ic50, median(cc50) FILTER (WHERE ok) AS cc50, median(si) FILTER (WHERE ok) AS si,
    avg((si > 8)::INT) FILTER (WHERE ok) AS selective_share,
    ((median(si) FILTER (WHERE ok)) > 8)::INT AS selective
FROM u GROUP BY compound_id
