CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
THEN try_cast(regexp_extract($1, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
    - coalesce(
        try_cast(ltrim(regexp_extract($1, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
        INTERVAL 0 HOUR)
END
