-- Content tokens of each review: white-space tokens of the cleaned text, numbered from 0, without stop words or short words.
WITH cleaned AS (
    SELECT _id,
           regexp_extract_all(regexp_replace(regexp_replace(lower(coalesce(review, '')), '\p{Nd}', '', 'g'), '[^\p{L}\p{N}_\s]', '', 'g'), '\S+') AS toks
    FROM reviews
), positioned AS (
    SELECT _id, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM cleaned
)
SELECT _id, CAST(pos AS INTEGER) AS pos, token
FROM positioned
WHERE length(token) >= 3 AND token NOT IN (SELECT word FROM palavras_vazias)
