-- uses: labelled_lines
WITH cells AS (
    SELECT
        count(*) FILTER (delivered = 1 AND is_minimum = 1) AS tp,
        count(*) FILTER (delivered = 1 AND is_minimum = 0) AS fp,
        count(*) FILTER (delivered = 0 AND is_minimum = 1) AS fn,
        count(*) FILTER (delivered = 0 AND is_minimum = 0) AS tn
    FROM labelled_lines
)
SELECT
    unnest(['tp', 'fp', 'fn', 'tn', 'accuracy', 'sensitivity', 'specificity']) AS metric,
    unnest([
        tp, fp, fn, tn, (tp + tn) / nullif(tp + fp + fn + tn, 0), tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)
    ]) AS metric_value
FROM cells
