-- One change message per id: the copy that arrived first.
SELECT mudanca_id, cliente_id, alterado_em, distrito, concelho, recebido_em
FROM (
    SELECT *, row_number() OVER (PARTITION BY mudanca_id ORDER BY recebido_em, alterado_em) AS rn
    FROM mudancas_distrito
)
WHERE rn = 1
