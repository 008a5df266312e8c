-- uses: price_fences, typical_lines
SELECT
    *, (SELECT count(*) FROM typical_lines) AS kept_count, (SELECT avg(rate_usd) FROM typical_lines) AS kept_mean
FROM price_fences
