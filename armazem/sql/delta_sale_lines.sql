-- Lines of the sale headers inside the window (2023-06-30, 2024-01-01).
SELECT id, venda_id, produto_id
FROM venda_produto
WHERE venda_id IN (
    SELECT venda_id FROM vendas WHERE data_venda > DATE '2023-06-30' AND data_venda < DATE '2024-01-01'
)
