"""Readers and writers: Parquet tables, the wiki XML dump, vector and layout
CSV files, the JSON-lines crawl index, and versioned stores for upserts."""
