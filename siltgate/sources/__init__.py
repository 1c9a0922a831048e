"""Storage layer: batch folders and Parquet tables on any Hadoop-compatible file system."""
