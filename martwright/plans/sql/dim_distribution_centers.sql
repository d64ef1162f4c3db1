-- uses: latest_centers
SELECT id AS distribution_center_id, if(trim(name) <> '', trim(name), 'Unknown') AS center_name, latitude, longitude
FROM latest_centers
