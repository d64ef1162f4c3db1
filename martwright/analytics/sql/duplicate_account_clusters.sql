WITH RECURSIVE traits (user_id, trait) AS (
    SELECT id, [lower(trim(email))] FROM users_raw
    WHERE id IS NOT NULL AND lower(trim(email)) NOT IN ('', 'unknown@example.com')
    UNION
    SELECT id, [lower(trim(street_address)), lower(trim(postal_code))] FROM users_raw
    WHERE id IS NOT NULL AND trim(street_address) <> '' AND trim(postal_code) <> ''
),
spokes AS (SELECT user_id, min(user_id) OVER (PARTITION BY trait) AS hub FROM traits),
links (user_id, other) AS (SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes),
reached (user_id, origin) AS (
    SELECT id, id FROM users_raw WHERE id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY user_id
