"""Column expressions for business measures, UTC date arithmetic, labels and partition values."""
