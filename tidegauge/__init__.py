"""Product analytics for an app with a news feed and a messenger, built on PySpark.

``functions``  column expressions
``operators``  DataFrame transformations
``sources``    schema definitions, readers and table storage
``jobs``       batch entry points that read sources and write results
``streaming``  streaming entry points that update results incrementally
``plans``      predefined queries over a directory of tables
"""

__version__ = "0.2.0"
