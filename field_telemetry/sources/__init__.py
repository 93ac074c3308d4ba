"""Reading and writing the layer tables, landed files and external databases."""
