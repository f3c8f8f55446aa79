"""dryspell: seasonal rainfall drought risk on Spark DataFrames.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, so many countries and forecast months run as one job.
"""

__version__ = "0.2.0"
