-- Every distinct text, read as each of the types that a column can have.
-- uses: customer_texts, activity_texts
WITH texts AS (
    SELECT unnest([*COLUMNS(* EXCLUDE (row_id, update_id, exported_at))]) AS text
    FROM customer_texts
    UNION
    SELECT unnest([*COLUMNS(* EXCLUDE (row_id, update_id, exported_at))]) FROM activity_texts
),
prepared AS (
    SELECT
        text,
        regexp_replace(text, '[^0-9.-]', '', 'g') AS bare,
        '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' AS decimal_form,
        try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y']) AS guess
    FROM texts
)
SELECT
    text,
    CASE WHEN regexp_full_match(text, decimal_form) AND isfinite(TRY_CAST(text AS DOUBLE))
        THEN TRY_CAST(text AS DOUBLE) END AS number,
    TRY_CAST(round(number) AS INTEGER) AS whole,
    CASE WHEN regexp_full_match(bare, decimal_form) AND isfinite(TRY_CAST(bare AS DOUBLE))
        THEN TRY_CAST(bare AS DOUBLE) END AS amount,
    CASE WHEN year(guess) >= 1 AND text IN (
        strftime(guess, '%Y-%m-%d'),
        strftime(guess, '%Y-%m-%d %H:%M:%S'),
        strftime(guess, '%d/%m/%Y')
    ) THEN guess END AS moment,
    moment::DATE AS day
FROM prepared
