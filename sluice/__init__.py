"""sluice: incremental ingestion and reporting jobs written as Spark DataFrame plans.

The package turns landed broker messages, CSV drops, spreadsheets, PDFs, web pages and
stored JSON replies into typed tables, keeps those tables current with streams, upserts and
maintained aggregates, and reports on them. Every job is a function from DataFrames (or a
folder of Parquet tables) to a DataFrame; the heavy lifting is done by Spark SQL operators.
"""

__version__ = "0.1.0"
