"""Result storage backed by Parquet directories on a shared file system."""
