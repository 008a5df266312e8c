-- uses: all_lines, complete_lines, located_prefixes, clean_lines, kept_lines
WITH survivors AS (
    SELECT 1 AS stage_no, order_ref FROM all_lines
    UNION ALL SELECT 2, order_ref FROM complete_lines
    UNION ALL SELECT 3, order_ref FROM complete_lines WHERE given_hours >= 0
    UNION ALL SELECT 4, order_ref FROM complete_lines WHERE given_hours >= 0 AND remaining_hours >= 0
    UNION ALL SELECT 5, order_ref FROM complete_lines JOIN located_prefixes ON prefix = origin_zip
        WHERE given_hours >= 0 AND remaining_hours >= 0
    UNION ALL SELECT 6, order_ref FROM clean_lines
    UNION ALL SELECT 7, order_ref FROM kept_lines
), stages (stage_no, stage) AS (
    VALUES
        (1, 'joined'), (2, 'complete'), (3, 'given_hours'), (4, 'remaining_hours'),
        (5, 'origin'), (6, 'destination'), (7, 'outliers')
)
SELECT
    stage_no, stage,
    count(order_ref) AS line_count,
    count(DISTINCT order_ref) AS order_count,
    coalesce(lag(line_count) OVER (ORDER BY stage_no) - line_count, 0) AS lines_dropped
FROM stages LEFT JOIN survivors USING (stage_no)
GROUP BY stage_no, stage
