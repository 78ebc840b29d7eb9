-- Reviews dated strictly inside (2023-06-30, 2024-01-01), plus those whose date does not parse.
WITH parsed AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?')
                   THEN try_cast(substr(data, 1, 10) AS DATE)
               WHEN regexp_full_match(data, '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}') AND regexp_full_match(data, '[0-9]+(/[0-9]+/|-[0-9]+-)[0-9]+')
                   THEN try_cast(printf('%s-%02d-%02d',
                                        regexp_extract(data, '([0-9]+)[/-]([0-9]+)[/-]([0-9]+)', 3),
                                        CAST(regexp_extract(data, '([0-9]+)[/-]([0-9]+)[/-]([0-9]+)', 2) AS INTEGER),
                                        CAST(regexp_extract(data, '([0-9]+)[/-]([0-9]+)[/-]([0-9]+)', 1) AS INTEGER)) AS DATE)
           END AS data_parsed
    FROM reviews
)
SELECT _id, data, email, id_produto, rating, review, data_parsed
FROM parsed
WHERE data_parsed IS NULL OR (data_parsed > DATE '2023-06-30' AND data_parsed < DATE '2024-01-01')
