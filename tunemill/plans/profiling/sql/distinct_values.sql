SELECT column_name, min(row_no) AS first_row_no, value
FROM ${nulled_artists} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    genres, begin_area, tags, type, release_groups, begin_date, end_date, "timestamp"))
GROUP BY ALL
