"""rentscope: rental-bond and resident-workforce analytics on Spark.

Ingests workbook cells and paged API responses, loads Parquet files into raw tables, stages and
models them into a housing star and an occupation star, checks them, and answers questions about
rents, demand and occupations. Every job is a DataFrame plan that Spark optimises and runs.
"""
