"""Race-outcome analytics on Spark: typed loading of a race-results archive,
era feature tables, model studies, diagnostics, run tables and feeds."""
