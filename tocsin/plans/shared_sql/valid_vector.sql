len($1) = 384 AND len(list_filter($1, lambda x: isfinite(x))) = 384
