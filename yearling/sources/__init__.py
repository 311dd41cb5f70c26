"""I/O for Parquet tables, text files, job output and temporary storage."""
