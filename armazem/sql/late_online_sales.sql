-- Sales dated before the latest date of any sale entered earlier.
SELECT venda_id, data_venda, prior_max, CAST(prior_max - data_venda AS INTEGER) AS lag_days
FROM (
    SELECT venda_id, data_venda,
           max(data_venda) OVER (ORDER BY venda_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM vendas
    WHERE venda_id IS NOT NULL
)
WHERE data_venda < prior_max
