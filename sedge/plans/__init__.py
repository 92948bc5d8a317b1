"""Jobs over a folder of monitoring tables.

Every public function here takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns the result as a DataFrame.  Parameters
have the defaults a monitoring team runs with; the operators underneath take
DataFrames and can be composed differently.
"""
