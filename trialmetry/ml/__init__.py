"""Models of conversion and usage, trained with MLlib on one row per organisation."""
