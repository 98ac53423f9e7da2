"""Jobs that compose the operators over one data folder.

Every public function here takes ``(spark, data_dir)`` and returns a
DataFrame, so a scheduler, a notebook or a test can run any single step of
the cleaning, panel and model stages on its own.
"""
