SELECT * FROM numbered_fact
