"""Predefined queries of the form ``query(spark, data_dir)`` over one snapshot of a chain's data.

Each runs a library operator or job on the tables in ``data_dir`` (see ``snapshot``) and returns
monetary values as doubles for notebooks and dashboards. Jobs write their tables to a new folder
under ``spark.checkpoint.dir``. Queries expressible in SQL have an equivalent in ``sql/NAME.sql``.
"""
