"""Layer namespaces and table definitions in the Spark catalog."""
