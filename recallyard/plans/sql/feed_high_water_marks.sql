-- uses: checked_changes checked_exports
WITH marks (feed_name, old_mark) AS (
    VALUES
        ('ownership_extract', TIMESTAMP '2018-01-01'),
        ('dealer_feed', TIMESTAMP '2020-01-01'),
        ('enrolment_feed', TIMESTAMP '2024-01-01'),
        ('repair_feed', TIMESTAMP '2024-01-01')
),
tracked (feed_name, value) AS (
    SELECT 'repair_feed', modified FROM checked_changes
    UNION ALL SELECT 'enrolment_feed', exported FROM checked_exports
    UNION ALL SELECT 'ownership_extract', ownership_start_date FROM ownership_extract
    UNION ALL
    SELECT 'dealer_feed', CASE WHEN load_date SIMILAR TO '\d{4}-\d\d-\d\d' AND load_date >= '0001'
        THEN TRY_CAST(load_date AS DATE) END
    FROM dealer_feed
)
SELECT
    feed_name, old_mark,
    greatest(old_mark, max(value)) AS new_mark,
    count(*) FILTER (value > old_mark) AS rows_after_mark,
    count(tracked.feed_name) - count(value) AS rows_unreadable
FROM marks
LEFT JOIN tracked USING (feed_name)
GROUP BY feed_name, old_mark
