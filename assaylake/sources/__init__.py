"""Data sources and sinks: marketplace exports, CSV folders and Parquet tables."""
