-- Expression: the instant that the column iso_text spells, or null.
CASE WHEN regexp_full_match(
    iso_text, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *'
) THEN
    try_cast(regexp_extract(trim(iso_text), '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP) - to_minutes(coalesce(
        try_cast(regexp_extract(iso_text, '([+-]\d\d):\d\d *$', 1) AS INTEGER) * 60
        + try_cast(regexp_replace(iso_text, '^.*([+-])\d\d:(\d\d) *$', '\1\2') AS INTEGER),
        0
    ))
END
