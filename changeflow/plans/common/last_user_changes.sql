-- Each user's change with the highest position.
-- uses: user_changes
SELECT * FROM user_changes QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
