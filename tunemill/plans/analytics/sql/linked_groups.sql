-- The groups of a surrounding "links", in which members with the same link are connected.
WITH RECURSIVE labels (member, label) USING KEY (member) AS (
    SELECT DISTINCT member, member FROM links
    UNION ALL
    SELECT b.member, min(changed.label)
    FROM labels AS changed
    JOIN links AS a ON a.member = changed.member
    JOIN links AS b ON b.link = a.link
    JOIN recurring.labels AS known ON known.member = b.member AND changed.label < known.label
    GROUP BY b.member
)
SELECT member, label, count(*) OVER (PARTITION BY label) AS group_size FROM labels
