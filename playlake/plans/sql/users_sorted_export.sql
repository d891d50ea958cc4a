SELECT *, rank() OVER (ORDER BY userId) AS first_position FROM user_versions
