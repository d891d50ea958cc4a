"""Reports on what people listen to, when, and for how long."""
