"""Reports and jobs over the lending tables, one module per subject."""
