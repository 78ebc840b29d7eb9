-- Sale headers strictly inside the window (2023-06-30, 2024-01-01).
SELECT venda_id, data_venda, valor_total, cliente_id
FROM vendas
WHERE data_venda > DATE '2023-06-30' AND data_venda < DATE '2024-01-01'
