-- Ratings and tax numbers read as decimal numbers truncated toward zero, 0 when not a number.
WITH raw AS (
    SELECT 'rating' AS field, _id AS item, rating AS raw FROM reviews
    UNION ALL
    SELECT 'nif', CAST(cliente_id AS VARCHAR), nif FROM clientes
)
SELECT field, item, raw,
       CASE WHEN regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trunc(CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS BIGINT)
            ELSE 0 END AS value
FROM raw
