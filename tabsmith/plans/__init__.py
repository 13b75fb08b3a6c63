"""Jobs and queries over a folder of competition tables.

Every function here takes ``(spark, data_dir)``: it reads the tables it
needs from ``<data_dir>/<name>.parquet`` with their declared schemas and
returns a DataFrame built from the operators. Jobs that persist results
take an output folder as well.
"""
