-- The chosen raw row of every distribution centre.
SELECT * FROM distribution_centers_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY name, latitude, longitude) = 1
