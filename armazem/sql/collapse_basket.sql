-- Basket grain: per sale with lines, the product of the smallest line id and the count of products.
SELECT venda_id, arg_min(produto_id, id) AS produto_id, CAST(count(produto_id) AS INTEGER) AS quantidade
FROM venda_produto
WHERE venda_id IN (SELECT venda_id FROM vendas)
GROUP BY venda_id
