-- uses: clean_lines
SELECT
    floor(feet / 5)::BIGINT * 5 AS feet_bin,
    count(*) AS line_count,
    avg((offer_type <> 'pool')::INT) AS ftl_share,
    avg((offer_type = 'pool')::INT) AS ptl_share,
    avg(rate) AS mean_rate,
    median(rate) AS median_rate,
    avg(floor(date_diff('second', ordered_at, created_at) / 3600)) AS mean_hours,
    median(floor(date_diff('second', ordered_at, created_at) / 3600)) AS median_hours
FROM clean_lines
WHERE delivered = 1 AND feet < 60
GROUP BY feet_bin
