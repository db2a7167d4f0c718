"""Named queries: functions of ``(spark, folder)`` over a folder of ``<table>.parquet`` inputs.

A query that reads only stored tables also accepts a warehouse root as its folder.

Queries never write to their input folder. A query that runs a load does so as a dry run against a
copy-on-write warehouse in scratch space, and returns that warehouse's resulting contents.

Each module has a ``<module>_sql`` counterpart with reference implementations in plain DuckDB SQL.
These favour readability over performance, and the tests compare the results of the two.
"""
