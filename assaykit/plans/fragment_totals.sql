-- Per measurement: overall, nitro, amine, aromatic-nitro and halogen fragment totals (missing counts as 0).
SELECT row_id,
    coalesce(list_sum(list_value(*COLUMNS('^fr_'))), 0)::BIGINT AS fr_total,
    (coalesce(fr_nitro, 0) + coalesce(fr_nitro_arom, 0) + coalesce(fr_nitro_arom_nonortho, 0))::BIGINT AS fr_nitro_total,
    (coalesce(fr_NH0, 0) + coalesce(fr_NH1, 0) + coalesce(fr_NH2, 0))::BIGINT AS fr_amine_total,
    (coalesce(fr_nitro_arom, 0) + coalesce(fr_nitro_arom_nonortho, 0))::BIGINT AS fr_aromatic_total,
    coalesce(fr_halogen, 0)::BIGINT AS fr_halogen_total
FROM compounds
