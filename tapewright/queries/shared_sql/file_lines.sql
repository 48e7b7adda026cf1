-- Every record of every file. The header has line_no 0.
WITH tokens AS (
    SELECT object_key, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (
        SELECT object_key, regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10),
            '(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)[,\n]|"(?s:.*)'
        ) AS found
        FROM bucket_files
    )
), written AS (
    SELECT object_key, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY object_key ORDER BY token_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
), decoded AS (
    SELECT *, regexp_full_match(field, '"([^"]|"")*"') AS is_quoted FROM written
)
SELECT object_key, row_number() OVER (PARTITION BY object_key ORDER BY line) - 1 AS line_no,
    list(IF(is_quoted, replace(field[2:-2], '""', '"'), field) ORDER BY token_no) AS fields,
    bool_and(is_quoted OR NOT starts_with(field, '"')) AS is_proper,
    bool_or(regexp_full_match(field, '"([^"]|"")*')) AS never_closes
FROM decoded
GROUP BY object_key, line
HAVING count(*) > 1 OR min(field) != ''
