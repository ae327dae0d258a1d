"""End-to-end jobs and table-level entry points.

Each ``*_report`` style function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame; each ``*_job`` function takes input and output
locations, writes its outputs and returns its main result.
"""
