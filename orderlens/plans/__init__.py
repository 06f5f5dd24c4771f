"""Jobs: each function takes (spark, data_dir) and returns a DataFrame over the tables in data_dir."""
