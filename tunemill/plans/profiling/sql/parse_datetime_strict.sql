SELECT row_no, raw_text, parsed_date IS NOT NULL AS is_valid, parsed_date
FROM (
    SELECT row_no, end_date AS raw_text,
           CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001'
                THEN try_cast(end_date AS DATE) END AS parsed_date
    FROM ${nulled_artists}
    WHERE end_date IS NOT NULL
)
