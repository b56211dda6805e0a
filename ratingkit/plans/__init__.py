"""The jobs: each takes a SparkSession and a data set folder and returns a DataFrame."""
