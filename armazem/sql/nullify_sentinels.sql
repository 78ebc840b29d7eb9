-- Whole-cell placeholders of online customers become null; e-mails are stripped and lower-cased first.
SELECT cliente_id,
       CASE WHEN nome IN ('', 'nan', 'none', 'n/a') THEN NULL ELSE nome END AS nome,
       CASE WHEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'n/a') THEN NULL
            ELSE lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS email,
       CASE WHEN genero IN ('', 'nan', 'none', 'n/a') THEN NULL ELSE genero END AS genero,
       CASE WHEN concelho IN ('', 'nan', 'none', 'n/a') THEN NULL ELSE concelho END AS concelho,
       CASE WHEN distrito IN ('', 'nan', 'none', 'n/a') THEN NULL ELSE distrito END AS distrito
FROM clientes
