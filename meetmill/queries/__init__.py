"""Predefined queries over a folder of Parquet tables. Each is a function taking ``(spark, data_dir)``.

Queries that write output accept ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""

from datetime import UTC, date, datetime, time

# For reproducibility, queries never read the system clock; these defaults apply unless the caller overrides them.
TODAY = date(2025, 7, 1)
RUN_TIME = datetime.combine(TODAY, time(), UTC)
