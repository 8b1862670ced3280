"""End-to-end models: raw logs -> parsed logs -> fact -> ratings -> published tables."""
