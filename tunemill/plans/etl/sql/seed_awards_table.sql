SELECT try_cast(fields[1] AS BIGINT) AS year, fields[2] AS title, fields[3] AS published_at,
       fields[4] AS updated_at, fields[5] AS category, fields[6] AS nominee, fields[7] AS artist,
       fields[8] AS workers, fields[9] AS img, lower(fields[10]) = 'true' AS winner
FROM ${judged_records}
WHERE table_name = 'award_csv' AND verdict = 'good'
