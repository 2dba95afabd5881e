-- Cutting at every quote leaves the unquoted stretches at odd places; only their commas separate.
WITH split AS (
    SELECT *, len(string_split(line, '"')) % 2 = 1 AS closed,
        string_split(line, '"')
            .list_transform(lambda part, place: if(place % 2 = 1, replace(part, ',', chr(1)), part))
            .array_to_string('"').string_split(chr(1))
            .list_transform(lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''))
            AS fields
    FROM legacy_csv_lines
), graded AS (
    SELECT record.file_name, record.line_no, header.fields AS names,
        CASE WHEN list_has_all(header.fields, ['Equipment Category', 'Equipment Type', 'Equipment Producer',
                 'Impacted Country', 'Action Type', 'Source Link']) IS NOT TRUE THEN 'bad_header'
             WHEN NOT record.closed OR len(record.fields) <> len(header.fields) THEN 'malformed'
             ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN record.fields END AS usable
    FROM split AS record LEFT JOIN split AS header ON header.file_name = record.file_name AND header.line_no = 0
    WHERE record.line_no <> 0 AND record.line <> ''
)
SELECT file_name, line_no, status,
    usable[list_position(names, 'Equipment Category')] AS category,
    usable[list_position(names, 'Equipment Type')] AS model,
    usable[list_position(names, 'Equipment Producer')] AS producer,
    usable[list_position(names, 'Impacted Country')] AS country,
    usable[list_position(names, 'Action Type')] AS action,
    usable[list_position(names, 'Source Link')] AS link
FROM graded
