"""End-to-end jobs over a folder of log tables: each takes `(spark, data_dir)`."""
