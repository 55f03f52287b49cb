-- Expression: the Avro string at the start of the hex digits in the column rest, and the digits after it.
SELECT CASE WHEN zigzag % 2 = 0 AND length(head) + zigzag <= length(rest) THEN {
    'text': substr(rest, length(head) + 1, zigzag), 'rest': substr(rest, length(head) + zigzag + 1)
} END
FROM (
    SELECT regexp_extract(rest, '^([89A-F].){0,4}[0-7].') AS head,
        list_sum([(('0x' || substr(head, 2 * i + 1, 2))::BIGINT & 127) << (7 * i)
            FOR i IN range(length(head) // 2)])::BIGINT
            AS zigzag
)
