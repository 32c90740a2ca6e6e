"""cardlake: a Spark-native lakehouse for nested card catalogs.

The package turns paged card API responses into layered tables (raw JSON,
bronze Parquet, silver parent/child tables, a keyed gold serving table) and
answers case-insensitive wildcard searches over the serving table, for one
term or a whole log of terms. Every step is a DataFrame transformation that
Spark plans, partitions and shuffles; nothing is funnelled through the driver.
"""

__all__ = ["schema", "session", "storage"]
