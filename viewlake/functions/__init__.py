"""Column expressions for JSON validation, timestamps, file names, curves and business metrics."""
