"""Input table readers and crash-safe table writers."""
