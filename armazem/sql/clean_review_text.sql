-- Review text lower-cased, decimal digits deleted, then everything but letters, numbers, '_' and white space deleted.
SELECT _id,
       regexp_replace(regexp_replace(lower(coalesce(review, '')), '\p{Nd}', '', 'g'), '[^\p{L}\p{N}_\s]', '', 'g') AS texto
FROM reviews
