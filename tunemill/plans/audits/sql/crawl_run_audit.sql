WITH pages AS ${good_pages}, lookups AS ${good_lookups}, listed AS (
    SELECT DISTINCT run_id, artist_id FROM ${page_entries}
), runs AS (
    SELECT run_id AS run, min(fetched_at) AS started_at, max(fetched_at) AS ended_at
    FROM (FROM artist_pages UNION ALL BY NAME FROM artist_details)
    GROUP BY run_id
)
SELECT run AS run_id,
       (SELECT count(DISTINCT page_id) FROM artist_pages WHERE run_id = run) AS page_count,
       (SELECT count(*) FROM pages WHERE run_id = run) AS good_pages,
       (SELECT count(DISTINCT lookup_id) FROM artist_details WHERE run_id = run) AS lookup_count,
       (SELECT count(*) FROM lookups WHERE run_id = run) AS good_lookups,
       (SELECT count(*) FROM listed WHERE run_id = run) AS listed_ids,
       (SELECT count(*) FROM listed ANTI JOIN lookups USING (run_id, artist_id) WHERE run_id = run)
           AS unresolved_ids,
       started_at, ended_at
FROM runs
