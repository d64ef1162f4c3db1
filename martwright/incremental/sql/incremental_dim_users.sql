-- The dimension is rebuilt for every load and compared with the one before.
-- uses: loads
WITH rebuilt AS (
    SELECT load_no, id, count(*) FILTER (received_at >= since) OVER (PARTITION BY load_no, id) AS received, {
        texts: [if(trim(raw) <> '', trim(raw), 'Unknown')
                FOR raw IN [first_name, last_name, city, state, country, traffic_source]],
        email: if(trim(email) <> '', lower(trim(email)), 'unknown@example.com'),
        gender: if(trim(gender) <> '', trim(gender), 'U'),
        age: age,
        created_at: created_at
    } AS cleaned
    FROM users_raw JOIN loads ON received_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY load_no, id
        ORDER BY created_at DESC, first_name, last_name, email, age, gender, city, state, country, traffic_source
    ) = 1
),
compared AS (SELECT *, lag(cleaned) OVER (PARTITION BY id ORDER BY load_no) AS earlier FROM rebuilt)
SELECT load_no, coalesce(sum(received), 0)::BIGINT AS rows_received,
       count(*) FILTER (received > 0 AND earlier IS NULL) AS inserted,
       count(*) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM cleaned) AS updated,
       count(*) FILTER (received > 0 AND earlier IS NOT DISTINCT FROM cleaned) AS unchanged,
       count(received) AS row_count
FROM loads LEFT JOIN compared USING (load_no)
GROUP BY load_no
