"""Writers of cleaned tables."""
