SELECT * FROM user_dim
