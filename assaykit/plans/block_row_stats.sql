-- Per measurement: sum and sample standard deviation over each surface-area block's non-missing values.
WITH raw AS (
    SELECT row_id, list_value(*COLUMNS('^PEOE_VSA')) AS p0, list_value(*COLUMNS('^SlogP_VSA')) AS s0,
        list_value(*COLUMNS('^EState_VSA')) AS e0
    FROM compounds
), blocks AS (
    SELECT row_id,
        list_filter(p0, lambda x: x IS NOT NULL AND NOT (x::VARCHAR ILIKE '%nan')) AS p,
        list_filter(s0, lambda x: x IS NOT NULL AND NOT (x::VARCHAR ILIKE '%nan')) AS s,
        list_filter(e0, lambda x: x IS NOT NULL AND NOT (x::VARCHAR ILIKE '%nan')) AS e
    FROM raw
)
SELECT row_id,
    coalesce(list_sum(p), 0.0) AS PEOE_VSA_sum, CASE WHEN len(p) >= 2 THEN list_stddev_samp(p) END AS PEOE_VSA_std,
    coalesce(list_sum(s), 0.0) AS SlogP_VSA_sum, CASE WHEN len(s) >= 2 THEN list_stddev_samp(s) END AS SlogP_VSA_std,
    coalesce(list_sum(e), 0.0) AS EState_VSA_sum, CASE WHEN len(e) >= 2 THEN list_stddev_samp(e) END AS EState_VSA_std
FROM blocks
