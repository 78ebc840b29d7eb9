-- Each sale line's product checked against the online product dimension, with its price.
WITH dim AS (
    SELECT produto_id, CAST(round_even(produto_preco, 2) AS DECIMAL(19, 2)) AS preco
    FROM produtos
    WHERE produto_id IS NOT NULL AND left(produto_nome, 45) NOT IN ('', 'nan', 'none')
)
SELECT l.id, l.produto_id, d.produto_id IS NOT NULL AS found, d.preco
FROM venda_produto l
JOIN vendas v ON l.venda_id = v.venda_id
LEFT JOIN dim d ON l.produto_id = d.produto_id
