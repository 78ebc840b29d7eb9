-- Online product dimension: names cut to 45 characters (placeholders null and rejected), default labels, cents kept.
WITH cut AS (
    SELECT produto_id,
           CASE WHEN left(produto_nome, 45) IN ('', 'nan', 'none') THEN NULL ELSE left(produto_nome, 45) END AS nome,
           CASE WHEN left(marca, 45) IS NULL OR left(marca, 45) IN ('', 'nan', 'none') THEN 'Desconhecida' ELSE left(marca, 45) END AS marca,
           CASE WHEN left(produto_categoria, 45) IS NULL OR left(produto_categoria, 45) IN ('', 'nan', 'none') THEN 'Sem Categoria' ELSE left(produto_categoria, 45) END AS categoria,
           CASE WHEN left(produto_subcategoria, 45) IS NULL OR left(produto_subcategoria, 45) IN ('', 'nan', 'none') THEN 'Sem Subcategoria' ELSE left(produto_subcategoria, 45) END AS subcategoria,
           CAST(round_even(produto_preco, 2) AS DECIMAL(19, 2)) AS preco
    FROM produtos
    WHERE produto_id IS NOT NULL
)
SELECT * FROM cut WHERE nome IS NOT NULL
