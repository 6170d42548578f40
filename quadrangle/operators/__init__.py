"""General-purpose distributed DataFrame operators that are resistant to data skew."""
