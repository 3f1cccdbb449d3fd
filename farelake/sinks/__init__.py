"""Output sinks: the data lake, its tables, the raw layer and JDBC databases."""
