"""Spark retail analytics jobs for an ice-cream business.

``sources`` reads and writes data, ``functions`` provides column expressions, ``operators`` provides
DataFrame transformations, ``plans`` and ``streaming`` compose them into batch and streaming jobs,
and ``queries`` exposes each result as a function of a Spark session and a table directory.
"""

__version__ = "0.2.0"
