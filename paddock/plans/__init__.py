"""The jobs, each a function of (spark, folder of raw tables)."""
