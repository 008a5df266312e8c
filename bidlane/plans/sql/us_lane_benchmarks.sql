-- uses: prorated_lines
WITH bests AS (
    SELECT
        origin_zip, destination_zip,
        count(*) AS offers, min(rate) AS best, min(rate / miles) FILTER (miles > 0) AS per_mile
    FROM prorated_lines
    WHERE rate > 0 AND regexp_full_match(origin_zip, '[0-9]+') AND regexp_full_match(destination_zip, '[0-9]+')
    GROUP BY origin_zip, destination_zip, order_ref
)
SELECT
    origin_zip, destination_zip, sum(offers)::BIGINT AS line_count, count(*) AS order_count,
    median(best) AS median_best_rate, median(per_mile) AS median_best_per_mile
FROM bests
GROUP BY ALL
