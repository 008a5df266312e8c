-- uses: clean_lines
WITH cells AS (
    SELECT
        unnest(['rate', 'miles', 'feet', 'load_bar_count', 'estimated_cost', 'given_hours', 'remaining_hours'])
            AS column_name,
        unnest([rate, miles, feet, load_bar_count, estimated_cost, given_hours, remaining_hours]) AS number
    FROM clean_lines
)
SELECT
    column_name, count(number) AS value_count, avg(number) AS mean_value, stddev_samp(number) AS sd,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.75) AS p75,
    max(number) AS max_value
FROM cells
GROUP BY column_name
