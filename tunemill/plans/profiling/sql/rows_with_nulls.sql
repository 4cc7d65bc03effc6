SELECT *, array_to_string(
              [name FOR name IN json_keys(to_json(listing)) IF (to_json(listing) ->> name) IS NULL],
              ',') AS missing_columns
FROM ${nulled_tracks} AS listing
ANTI JOIN ${complete_tracks} USING (row_no)
