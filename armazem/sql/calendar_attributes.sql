-- Weekday name, ISO week, month, quarter and calendar year of each sale date.
SELECT DISTINCT data_venda AS data,
       dayname(data_venda) AS dia_semana,
       CAST(weekofyear(data_venda) AS INTEGER) AS semana,
       CAST(month(data_venda) AS INTEGER) AS mes,
       CAST(quarter(data_venda) AS INTEGER) AS trimestre,
       CAST(year(data_venda) AS INTEGER) AS ano
FROM vendas
WHERE data_venda IS NOT NULL
