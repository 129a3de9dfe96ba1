SELECT count(*) AS num_of_rows FROM summary
