"""motormart: retail analytics for a chain of car-parts and service stores, on Spark.

Raw extract files land as text (Bronze), are cleaned and deduplicated into typed
latest-wins tables (Silver), keep Type 2 history for customers, products and
stores, and feed a star schema of order, store, product and customer facts that
separates gross, net and cancelled revenue. Business measures, point-in-time
joins and data-quality checks sit on top.

Every operator is a plain DataFrame-to-DataFrame function; I/O happens only in
``motormart.sources`` and ``motormart.streaming``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
