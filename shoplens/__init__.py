"""shoplens: clickstream, ad-click, access-log and text analytics on Spark.

The package is organised by concern:

* ``shoplens.sources``   readers and parsers for the raw inputs, catalog and file round trips
* ``shoplens.functions`` column expressions shared by readers and analyses
* ``shoplens.operators`` general DataFrame operators (joins, aggregates, windows, layout)
* ``shoplens.plans``     the end-to-end analyses, each a function from DataFrames to a DataFrame
* ``shoplens.streaming`` Structured Streaming jobs over the ad-click topic and the action log

Every analysis is a lazy DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["session"]
