-- The three most frequent content tokens per review (ties by first position), joined by ', '; 'n/a' without tokens.
WITH cleaned AS (
    SELECT _id,
           regexp_extract_all(regexp_replace(regexp_replace(lower(coalesce(review, '')), '\p{Nd}', '', 'g'), '[^\p{L}\p{N}_\s]', '', 'g'), '\S+') AS toks
    FROM reviews
), positioned AS (
    SELECT _id, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM cleaned
), content AS (
    SELECT _id, token, pos FROM positioned
    WHERE length(token) >= 3 AND token NOT IN (SELECT word FROM palavras_vazias)
), counted AS (
    SELECT _id, token, count(*) AS n, min(pos) AS first_pos FROM content GROUP BY _id, token
), ranked AS (
    SELECT _id, token, row_number() OVER (PARTITION BY _id ORDER BY n DESC, first_pos) AS rk FROM counted
), joined AS (
    SELECT _id, string_agg(token, ', ' ORDER BY rk) AS top3termos FROM ranked WHERE rk <= 3 GROUP BY _id
)
SELECT r._id, coalesce(j.top3termos, 'n/a') AS top3termos
FROM reviews r LEFT JOIN joined j ON r._id = j._id
