"""Row-level column expressions shared by the operators. String arguments are column names or SQL expressions."""
