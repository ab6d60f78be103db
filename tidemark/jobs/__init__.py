"""Ready-made jobs over a folder of tables, each a function (spark, folder) -> DataFrame, with DuckDB reference SQL beside them."""
