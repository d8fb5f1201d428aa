list_transform(regexp_extract_all($1, '[\p{L}\p{N}]+'), lambda run: lower(run))
