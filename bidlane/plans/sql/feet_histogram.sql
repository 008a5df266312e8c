-- uses: clean_lines
WITH lengths AS (
    SELECT 'line' AS grain, feet FROM clean_lines
    UNION ALL
    SELECT 'order', first(feet ORDER BY created_at, feet) FROM clean_lines GROUP BY order_ref
), bins AS (
    SELECT
        grain,
        count(*) AS total,
        min(feet) - if(min(feet) = max(feet), 0.5, 0) AS lo,
        max(feet) + if(min(feet) = max(feet), 0.5, 0) AS hi,
        (hi - lo) / 20 AS width,
        unnest(range(20))::INT AS bin_no
    FROM lengths
    GROUP BY grain
)
SELECT
    bins.grain, bin_no,
    lo + bin_no * width AS bin_start,
    bin_start + width AS bin_end,
    count(*) FILTER (least(floor(20 * (feet - lo) / (hi - lo)), 19) = bin_no) AS value_count,
    value_count / (total * width) AS density
FROM bins JOIN lengths USING (grain)
GROUP BY bins.grain, bin_no, lo, width, total
