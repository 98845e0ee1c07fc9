"""Reading and writing: declared schemas, Parquet/CSV/xlsx/SQL-dump/JDBC readers, the CSV writer
and the atomic, versioned Parquet table store."""
