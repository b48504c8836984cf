"""Reading and writing sale tables, the text export and CSV files."""
