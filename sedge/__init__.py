"""sedge: Spark jobs for monitoring nature-based water-treatment sites.

The library turns raw sensor messages, LoRaWAN uplinks, satellite scene
catalogues and decoded raster cells into decoded measurements, hourly series,
validation reports, spectral indices and provenance records.  Every operator
is a plain ``DataFrame -> DataFrame`` function so that jobs compose with
``DataFrame.transform`` and run unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
