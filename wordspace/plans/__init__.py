"""End-to-end jobs.  Each takes a SparkSession and the folder holding the
input tables (and, where it writes, an output folder) and returns the job's
result as a DataFrame."""
