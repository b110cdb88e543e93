"""Artist search, artist pages, collaboration graph analysis and demand metrics."""
