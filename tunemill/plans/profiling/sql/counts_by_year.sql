SELECT year, count(*) FILTER (kind = 'award') AS award_rows,
       count(*) FILTER (kind = 'begin_date') AS career_starts,
       count(*) FILTER (kind = 'end_date') AS career_ends
FROM (
    SELECT 'award' AS kind, year FROM awards
    UNION ALL
    SELECT kind, year(try_cast((text || '-01-01')[:10] AS DATE))
    FROM artist_extracts UNPIVOT (text FOR kind IN (begin_date, end_date))
    WHERE regexp_full_match(text, '\d{4}(-\d\d){0,2}') AND text >= '0001'
)
WHERE year IS NOT NULL
GROUP BY year
