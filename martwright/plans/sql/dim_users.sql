-- uses: latest_users
SELECT id AS user_id,
       if(trim(first_name) <> '', trim(first_name), 'Unknown') AS first_name,
       if(trim(last_name) <> '', trim(last_name), 'Unknown') AS last_name,
       if(trim(email) <> '', lower(trim(email)), 'unknown@example.com') AS email,
       age,
       if(trim(gender) <> '', trim(gender), 'U') AS gender,
       if(trim(city) <> '', trim(city), 'Unknown') AS city,
       if(trim(state) <> '', trim(state), 'Unknown') AS state,
       if(trim(country) <> '', trim(country), 'Unknown') AS country,
       if(trim(traffic_source) <> '', trim(traffic_source), 'Unknown') AS traffic_source,
       created_at AS created_at_utc
FROM latest_users
