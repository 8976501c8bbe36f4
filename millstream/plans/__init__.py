"""Named jobs: each takes ``(spark, root)``, reads the tables of data folder ``root`` and returns a DataFrame."""
