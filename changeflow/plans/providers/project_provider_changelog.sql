-- uses: provider_rows
SELECT seq, if(op = 'd' OR before_row.id <> after_row.id, '-D', '-U') AS row_kind, before_row.id AS id,
       before_row.name AS name, length(before_row.description)::INTEGER AS description_chars
FROM provider_rows
WHERE op IN ('u', 'd') AND before_row.id IS NOT NULL
UNION ALL
SELECT seq, if(op <> 'u' OR before_row.id <> after_row.id, '+I', '+U'), after_row.id,
       after_row.name, length(after_row.description)::INTEGER
FROM provider_rows
WHERE op IN ('r', 'c', 'u') AND after_row.id IS NOT NULL
