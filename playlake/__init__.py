"""A music streaming data lake that loads JSON logs and song records into a Parquet star schema for analytics."""
