"""Data quality checks on the source data, and on the rows it causes the lake to drop or duplicate."""
