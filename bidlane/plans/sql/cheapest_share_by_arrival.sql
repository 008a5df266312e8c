-- uses: labelled_lines
SELECT
    n_offer,
    count(*) AS line_count,
    count(*) FILTER (is_minimum = 1) AS cheapest_lines,
    count(*) FILTER (delivered = 1) AS delivered_lines,
    cheapest_lines / line_count AS cheapest_share,
    avg(rate - min_rate) AS mean_excess
FROM labelled_lines
GROUP BY n_offer
