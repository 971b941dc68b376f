"""Trip models, marts and analytical queries as functions over DataFrames."""
