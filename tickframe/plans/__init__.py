"""Entry points: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``; the
functions read ``quote_ticks``, ``feed_responses`` or ``flow_predictions``
from it and compose the operators of ``tickframe.operators``.
"""
