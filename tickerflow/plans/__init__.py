"""Table-level jobs: each takes a session and the folder of landed tables.

A job scans what it needs, calls the operators and returns one lazy
DataFrame; jobs that store results write below `spark.checkpoint.dir`.
"""
