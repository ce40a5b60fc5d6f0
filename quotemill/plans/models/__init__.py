"""Jobs that train models on the quotes. Each model is a set of tables, so it need not fit in a single process."""
