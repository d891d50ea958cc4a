SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, count(DISTINCT start_time) AS n_before,
       count(DISTINCT start_time) FILTER (file_day >= DATE '2020-12-01') AS n_after
FROM plays WHERE ts IS NOT NULL
GROUP BY ALL
