-- District from the gazetteer (any case), else from the exact municipality (higher priority wins), else 'Desconhecido'.
WITH districts AS (
    SELECT lower(distrito) AS dkey, min(distrito) AS dname FROM concelhos GROUP BY lower(distrito)
), municipalities AS (
    SELECT concelho AS mkey, arg_max(distrito, prioridade) AS mname FROM concelhos GROUP BY concelho
)
SELECT c.cliente_id, coalesce(d.dname, m.mname, 'Desconhecido') AS distrito
FROM clientes c
LEFT JOIN districts d ON d.dkey = lower(regexp_replace(c.distrito, '^\s+|\s+$', '', 'g'))
LEFT JOIN municipalities m ON m.mkey = c.concelho
