replace(strftime($1, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00'
