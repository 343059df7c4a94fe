"""Data quality checks on the Bronze tables that explain what Silver drops, duplicates or imputes."""
