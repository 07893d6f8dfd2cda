"""Models, data-quality checks and reports over the stored tables."""
