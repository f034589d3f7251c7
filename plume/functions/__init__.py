"""Column-level functions: each takes and returns Spark Columns, so it stays inside whole-stage codegen."""
