"""Runnable jobs over a folder of layer tables.

Every function takes a SparkSession and the folder holding the tables as
``<name>.parquet`` datasets (``readings``, ``trusted_readings``,
``sensor_csv_lines``, ``forecast_docs``, ``forecasts``), plus the job's own
parameters, and returns the job's result as a DataFrame. Jobs that publish
a table write it below the session's shared work folder
(``spark.checkpoint.dir``) and return it read back.
"""

import datetime as _dt

# Processing time the jobs stamp on rows they write, unless given. A fixed
# default makes a rerun or a restart after a stop produce identical tables.
DEFAULT_RUN_TS = _dt.datetime(2025, 7, 1, 0, 0, 0)
