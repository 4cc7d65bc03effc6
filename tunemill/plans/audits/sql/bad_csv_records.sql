SELECT table_name, line_id, file_name, line, verdict,
       if(verdict = 'bad_type', array_to_string(misfits, ','), '') AS misfits
FROM ${judged_records}
WHERE verdict IN ('bad_shape', 'bad_type')
