-- Units per (sale, product): every sale line is one unit.
SELECT venda_id, produto_id, CAST(count(*) AS INTEGER) AS quantidade
FROM venda_produto
GROUP BY venda_id, produto_id
