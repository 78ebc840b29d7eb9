-- Sale lines with their header's date and customer.
SELECT l.id, l.venda_id, l.produto_id, v.data_venda, v.cliente_id
FROM venda_produto l JOIN vendas v ON l.venda_id = v.venda_id
