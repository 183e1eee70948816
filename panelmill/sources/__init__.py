"""Sources and sinks: the bulk CSV feed, delivered files, the Parquet warehouse and relational databases."""
