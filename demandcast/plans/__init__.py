"""End-to-end jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)``: it reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that persist results write them
below the session's shared checkpoint folder, into a folder no other run
uses, and return what they wrote.
"""
