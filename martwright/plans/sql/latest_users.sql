-- The current raw row of every user.
SELECT * FROM users_raw
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY created_at DESC, first_name, last_name, email, age, gender, city, state, country, traffic_source,
             street_address, postal_code, received_at
) = 1
