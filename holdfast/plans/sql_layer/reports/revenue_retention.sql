-- Net revenue retention with its parts, and gross retention, which gives no credit for expansion.
SELECT *, nrr_pct - expansion_pp AS gross_retention_pct FROM v_nrr
