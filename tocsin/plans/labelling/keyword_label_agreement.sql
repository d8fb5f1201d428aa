SELECT
    stored_label, keyword_label, count(*) AS posts,
    posts / sum(posts) OVER (PARTITION BY stored_label) AS share_of_stored,
    posts / sum(posts) OVER (PARTITION BY keyword_label) AS share_of_keyword
FROM (SELECT crisis_type AS stored_label, @keyword_label(title) AS keyword_label FROM @posts WHERE is_allowed)
GROUP BY stored_label, keyword_label
