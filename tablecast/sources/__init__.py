"""Raw input readers and storage for tables, datasets and models in a shared directory."""
