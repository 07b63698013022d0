-- uses: dealer_staging_load
WITH RECURSIVE contacts AS (
    SELECT dealer_id, contact FROM (
        SELECT dealer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
        FROM dealer_staging_load
        WHERE length(contact) >= 7
        UNION
        SELECT
            dealer_id,
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FROM dealer_staging_load
        WHERE contains(email, '@')
    )
),
linked AS (
    SELECT dealer_id, dealer_id AS other_id FROM dealer_staging_load
    UNION
    SELECT l.dealer_id, theirs.dealer_id
    FROM linked l
    JOIN contacts ours ON ours.dealer_id = l.other_id
    JOIN contacts theirs ON theirs.contact = ours.contact
)
SELECT dealer_id, min(other_id) AS group_id, count(*) AS group_size
FROM linked
GROUP BY dealer_id
