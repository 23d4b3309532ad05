"""Jobs: each reads the stored tables under a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, ...)``. Jobs that must leave files
behind (typed tables, quarantines, CSV exports) write them under the shared work folder
named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
