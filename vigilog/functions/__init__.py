"""Column expressions: pure Spark SQL builders, evaluated inside whole-stage codegen."""
