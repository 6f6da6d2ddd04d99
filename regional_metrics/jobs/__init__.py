"""Entry points: each job takes ``(spark, folder)`` (plus optional parameters)
and returns a DataFrame over the input tables found in ``folder``."""
