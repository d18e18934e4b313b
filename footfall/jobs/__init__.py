"""Jobs that read files or streams and write reports or tables. Each also returns its result."""
