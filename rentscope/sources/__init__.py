"""Sources: raw Parquet datasets, workbook cells and files, API response pages, a paged API."""
