"""Jobs: each reads landed tables from a base folder and returns a DataFrame.

Every job takes ``(spark, base)`` plus keyword parameters with the live
system's defaults, so it can be scheduled as is or composed further.
"""
