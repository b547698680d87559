"""Polygon joins, overlays, validation and simplification over tables of boundary chains."""
