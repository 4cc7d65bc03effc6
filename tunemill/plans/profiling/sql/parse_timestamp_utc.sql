SELECT column_name, raw_text,
       CASE WHEN regexp_full_match(raw_text, ${instant_notation}) AND raw_text >= '0001'
            THEN try_cast(raw_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS instant,
       count(*) AS n
FROM ${extract_awards} UNPIVOT (raw_text FOR column_name IN (published_at, updated_at))
GROUP BY ALL
