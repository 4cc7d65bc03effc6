SELECT table_name, file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'skipped') AS skipped_count,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape_count,
       count(*) FILTER (verdict = 'bad_type') AS bad_type_count,
       count(*) FILTER (verdict = 'good') AS good_count
FROM ${judged_records}
GROUP BY ALL
