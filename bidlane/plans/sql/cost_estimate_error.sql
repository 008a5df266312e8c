-- uses: labelled_lines
SELECT
    line_set,
    count(min_rate) AS line_count,
    avg((estimated_cost - min_rate) ** 2) AS mse,
    sqrt(mse) AS rmse,
    avg(abs(estimated_cost - min_rate)) AS mae
FROM (VALUES ('all', 0), ('all', 1), ('cheapest', 1)) line_sets (line_set, is_minimum)
LEFT JOIN labelled_lines USING (is_minimum)
GROUP BY line_set
