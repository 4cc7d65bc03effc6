-- The artist extracts with markers as null.
SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ${markers} THEN COLUMNS(*) END FROM artist_extracts
