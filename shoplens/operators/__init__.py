"""General DataFrame operators: joins, aggregates, windows, ordering, set operations,
sampling and data layout. Each takes and returns DataFrames and runs as Spark SQL."""
