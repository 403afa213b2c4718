"""Named jobs: each takes ``(spark, data_dir)``, reads the tables of that
folder and returns its result as a DataFrame."""
