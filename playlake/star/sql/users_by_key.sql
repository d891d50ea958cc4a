SELECT userId, firstName, lastName, gender, level FROM latest_plays
