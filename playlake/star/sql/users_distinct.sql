SELECT * FROM user_versions
