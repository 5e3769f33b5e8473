"""General table operators with column names as parameters."""
