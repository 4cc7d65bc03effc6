-- The track listing with missing values as null. As text, NaN is a marker too.
SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ${markers} THEN COLUMNS(*) END FROM tracks
