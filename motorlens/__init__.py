"""motorlens: Spark-native analytics for used-vehicle listings.

The library turns collected listing records, saved web pages, certificate
auction results and owners' replacement requests into typed tables,
valuations, quality reports, price models and ranked recommendations.
Every operator takes and returns DataFrames; only jobs in ``plans`` and
``streaming`` run actions or write output.
"""

__version__ = "0.1.0"
