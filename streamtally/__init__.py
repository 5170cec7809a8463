"""streamtally: word counting over text channels and a synthetic retail data set, on Spark.

Column expressions live in ``functions``, DataFrame operators in
``operators``, tables, channels and files in ``sources``, Structured
Streaming jobs in ``streaming``, and runnable jobs over a data set folder in
``plans``.
"""
