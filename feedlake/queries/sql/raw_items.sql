-- Each raw line that is not blank; item is null unless the line is a JSON object.
SELECT *,
    CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS item
FROM bronze_lines
WHERE regexp_matches(line, '[^\s\v\pZ\x{85}]')
