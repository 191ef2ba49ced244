-- The parsed records of each feed's own table.
-- uses: parsed_records
SELECT * EXCLUDE (is_own) FROM parsed_records WHERE is_own
