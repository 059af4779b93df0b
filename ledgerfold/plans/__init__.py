"""Invoice reports and the transformations used to build them."""
