-- uses: user_changelog
SELECT * FROM user_changelog
