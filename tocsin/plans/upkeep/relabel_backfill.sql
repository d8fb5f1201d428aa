SELECT
    record_id, title, crisis_type AS old_label,
    CASE WHEN is_allowed THEN crisis_type ELSE @keyword_label(title) END AS crisis_type,
    NOT is_allowed AS relabelled
FROM @posts
