SELECT * EXCLUDE (run_id, asked_for, fetched_at) FROM ${flat_lookups}
