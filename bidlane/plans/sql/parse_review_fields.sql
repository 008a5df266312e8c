SELECT
    review_id,
    CASE WHEN regexp_full_match(right(review_time, 4), '[0-9]{4}') THEN right(review_time, 4)::INT END AS review_year,
    votes[1] AS helpful_votes,
    votes[2] AS total_votes,
    CASE WHEN isfinite(overall) THEN overall END AS rating
FROM (
    SELECT *, CASE WHEN regexp_full_match(helpful, '\[[0-9]{1,9}, [0-9]{1,9}\]') THEN helpful::INT[] END AS votes
    FROM carrier_reviews
)
