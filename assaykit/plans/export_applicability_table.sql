-- The applicability lookup table with a leading 0-based row index in stored order.
SELECT (row_number() OVER () - 1)::BIGINT AS index, * FROM feature_applicability
