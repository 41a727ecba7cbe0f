"""Reading the ERP tables: typed Parquet scans, database snapshots and bulk loads."""

from kontor.sources.tables import Side, Tables, load_tables, purchase_side, sales_side

__all__ = ["Side", "Tables", "load_tables", "purchase_side", "sales_side"]
