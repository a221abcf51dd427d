"""Jobs of every stage, each taking (spark, data_dir) and returning a DataFrame."""
