"""Incremental maintenance of panels and quarantines as landed pages arrive."""
