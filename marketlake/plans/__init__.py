"""Named jobs, one function per report or ingest, each taking (spark, data_dir) with the raw
tables under ``data_dir``; ``*_sql`` modules beside them state the expected results in SQL."""
