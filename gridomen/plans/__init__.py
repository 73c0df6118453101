"""Spark jobs. Each takes a session and the inputs, and returns its result as a DataFrame.

``data`` is a folder in the standard layout or an ``Inputs``. Jobs that write output do so under
``out_dir``, or in a new folder under ``spark.checkpoint.dir`` if none is given.
"""

from gridomen.plans.run import Data, PreparedRun, Run, StoringRun

__all__ = ["Data", "PreparedRun", "Run", "StoringRun"]
