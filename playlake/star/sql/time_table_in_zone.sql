SELECT DISTINCT strftime(t, '%Y-%m-%d %H:%M:%S') AS start_time, hour(t)::INT AS hour, day(t)::INT AS day,
       week(t)::INT AS week, month(t)::INT AS month, year(t)::INT AS year, (dayofweek(t) + 1)::INT AS weekday
FROM (SELECT timezone('America/Los_Angeles', timezone('UTC', start_time)) AS t FROM plays)
