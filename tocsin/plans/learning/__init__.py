"""Jobs that train models on the pipeline's own data and evaluate them on held-out data."""
