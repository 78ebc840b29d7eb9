-- E-mail match keys of customers and reviews: stripped, lower-cased, placeholders null.
WITH raw AS (
    SELECT 'clientes' AS source, CAST(cliente_id AS VARCHAR) AS item, email AS raw FROM clientes
    UNION ALL
    SELECT 'reviews', _id, email FROM reviews
)
SELECT source, item, raw,
       CASE WHEN lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'n/a', 'sem email', 'desconhecido') THEN NULL
            ELSE lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) END AS email_key
FROM raw
