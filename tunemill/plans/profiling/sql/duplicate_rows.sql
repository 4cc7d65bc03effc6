SELECT * EXCLUDE (content), count(*) OVER equal AS copy_count,
       min(row_no) OVER equal AS first_row_no
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (row_no))) AS content FROM ${nulled_tracks})
WINDOW equal AS (PARTITION BY content)
QUALIFY copy_count > 1
