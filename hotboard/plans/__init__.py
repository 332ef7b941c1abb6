"""Queries over the site's tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``heat_lines``, ``landing_files`` and ``room_docs`` as
Parquet.  Queries that publish documents write them under a fresh folder in
the session's checkpoint folder and return what they read back.
"""
