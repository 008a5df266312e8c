-- uses: cost_model_features
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS line_no, [rate_usd, miles, feet, remaining_hours, business_hours] AS numbers
    FROM cost_model_features
), cells AS (
    SELECT
        line_no,
        unnest(['rate_usd', 'miles', 'feet', 'remaining_hours', 'business_hours']) AS name,
        unnest(numbers) AS number
    FROM numbered
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(a.number + b.number) AS pair_count,
    nullif(corr(a.number, b.number), 'NaN') AS correlation
FROM cells a JOIN cells b USING (line_no)
GROUP BY ALL
