WITH states AS (
    SELECT id AS user_id, created_at AS valid_from, {
        email: if(trim(email) <> '', lower(trim(email)), 'unknown@example.com'),
        city: if(trim(city) <> '', trim(city), 'Unknown'),
        state: if(trim(state) <> '', trim(state), 'Unknown'),
        country: if(trim(country) <> '', trim(country), 'Unknown')
    } AS tracked
    FROM users_raw
    WHERE id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, created_at ORDER BY first_name, last_name, email, age, gender, city, state, country
    ) = 1
),
changes AS (
    FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, (row_number() OVER timeline)::INT AS version_no, tracked.*, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY user_id ORDER BY valid_from)
