SELECT id AS event_id, user_id, session_id,
       if(trim(event.event_type) <> '', lower(trim(event.event_type)), 'unknown') AS event_type, product_id,
       if(trim(event.traffic_source) <> '', trim(event.traffic_source), 'Unknown') AS traffic_source,
       created_at AS created_at_utc
FROM events_raw AS event
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY created_at DESC, user_id, session_id, event.event_type, product_id, event.traffic_source, uri
) = 1
