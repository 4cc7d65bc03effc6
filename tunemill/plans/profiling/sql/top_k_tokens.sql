SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, token))::INT AS place,
       token, count(*) AS n
FROM (SELECT column_name, regexp_replace(token, ${padding}, '', 'g') AS token FROM ${split_tokens})
WHERE token != ''
GROUP BY column_name, token
QUALIFY place <= 10
