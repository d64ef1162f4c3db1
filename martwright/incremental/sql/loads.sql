-- The three loads of a replay, each with the range of arrival times that it takes.
SELECT * FROM (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2025-12-01'),
           (2, TIMESTAMP '2025-12-01', TIMESTAMP '2025-12-25'),
           (3, TIMESTAMP '2025-12-25', TIMESTAMP 'infinity')
) AS ranges (load_no, since, cutoff)
