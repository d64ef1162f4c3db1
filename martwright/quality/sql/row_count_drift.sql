-- uses: daily_arrivals
WITH compared AS (
    SELECT table_name, load_date, received AS row_count,
           (SELECT if(count(*) = 7, sum(earlier.received) / 7, NULL) FROM daily_arrivals AS earlier
            WHERE earlier.table_name = today.table_name AND today.load_date - earlier.load_date BETWEEN 1 AND 7
           ) AS baseline
    FROM daily_arrivals AS today
)
SELECT *, row_count / nullif(baseline, 0) AS ratio,
       CASE WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high' END AS alert
FROM compared
