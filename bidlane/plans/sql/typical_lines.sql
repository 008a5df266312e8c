-- uses: cost_model_features, price_fences
SELECT *
FROM cost_model_features
WHERE rate_usd > (SELECT lower_fence FROM price_fences) AND rate_usd < (SELECT upper_fence FROM price_fences)
