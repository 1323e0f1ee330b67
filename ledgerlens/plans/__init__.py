"""Jobs: operators wired to the tables stored under a root folder, with default parameters.

Every job takes ``(spark, root)`` plus keyword parameters and returns a DataFrame; the
jobs that write put their output in a fresh folder under the session's shared
checkpoint folder unless a target is given.
"""
