"""Models that train on the catalog and listening history, then score every row."""
