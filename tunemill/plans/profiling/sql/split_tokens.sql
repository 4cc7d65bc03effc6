SELECT row_no, column_name, (generate_subscripts(tokens, 1) - 1)::INT AS token_no,
       unnest(tokens) AS token
FROM (
    SELECT row_no, column_name, string_split(value, ',') AS tokens
    FROM ${nulled_artists} UNPIVOT (value FOR column_name IN (genres, tags))
)
