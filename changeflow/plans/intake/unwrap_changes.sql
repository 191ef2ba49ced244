-- The image's text is one of many that parse to the same value.
-- uses: own_records
SELECT feed, seq, op, image_from, image::VARCHAR AS image, list_sort(list_distinct(json_keys(image))) AS field_names
FROM own_records
WHERE json_type(doc) = 'OBJECT'
