-- The number in each display text.
-- uses: kpi_summary
SELECT
    kpi,
    display,
    TRY_CAST(regexp_extract(replace(display, ',', ''), '[-+]?[0-9.]+') AS DOUBLE) AS number,
    unit
FROM kpi_summary
