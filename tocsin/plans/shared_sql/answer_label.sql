coalesce(nullif(regexp_extract(lower($1), array_to_string(@labels, '|')), ''), 'none')
