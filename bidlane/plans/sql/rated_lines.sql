-- uses: clean_lines
SELECT
    *,
    greatest(0, avg(rate) OVER () - 2.5 * stddev_pop(rate) OVER ()) AS lower_bound,
    avg(rate) OVER () + 2.5 * stddev_pop(rate) OVER () AS upper_bound
FROM clean_lines
WHERE rate IS NOT NULL
