SELECT CASE WHEN list_contains(@labels, label) THEN label ELSE 'none' END
FROM (
    SELECT arg_min(terms.crisis_type, list_position(@words($1), terms.term)) AS label
    FROM crisis_terms AS terms
)
