"""Read plans and the SQL statements that implement them. Nothing in this package accesses a database."""
