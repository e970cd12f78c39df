"""Reading raw inputs and layer tables, and writing layer tables."""
