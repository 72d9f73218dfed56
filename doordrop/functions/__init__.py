"""Row-level expression builders. Each takes Spark SQL expression strings and returns a new expression."""
