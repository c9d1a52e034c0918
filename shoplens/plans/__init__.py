"""Jobs: each reads the shop's tables from a folder and returns a result DataFrame.

Every job takes ``(spark, tables_dir)`` plus optional parameters, so a
scheduler can run it by name.  Jobs that write tables put them under the
session's shared checkpoint folder and return what they wrote, read back.
"""
