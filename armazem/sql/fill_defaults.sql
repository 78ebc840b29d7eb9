-- Catalogue labels cut to 45 characters, placeholders replaced by the default labels.
SELECT produto_id,
       CASE WHEN left(marca, 45) IS NULL OR left(marca, 45) IN ('', 'nan', 'none') THEN 'Desconhecida' ELSE left(marca, 45) END AS marca,
       CASE WHEN left(produto_categoria, 45) IS NULL OR left(produto_categoria, 45) IN ('', 'nan', 'none') THEN 'Sem Categoria' ELSE left(produto_categoria, 45) END AS categoria,
       CASE WHEN left(produto_subcategoria, 45) IS NULL OR left(produto_subcategoria, 45) IN ('', 'nan', 'none') THEN 'Sem Subcategoria' ELSE left(produto_subcategoria, 45) END AS subcategoria
FROM produtos
