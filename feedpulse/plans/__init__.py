"""End-to-end jobs. Each reads a folder of tables and returns a DataFrame; jobs that store
results take the target path."""
