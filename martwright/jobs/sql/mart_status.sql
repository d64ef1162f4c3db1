-- The sizes, checks and revenue of a mart, one row each.
-- uses: transform_mart, transform_views, run_dq_checks
SELECT object_name AS name, transform_mart.row_count AS observed, NULL::BOOLEAN AS ok, revenue
FROM transform_mart LEFT JOIN transform_views ON object_name = view_name
UNION ALL
SELECT check_name, observed, ok, NULL FROM run_dq_checks
