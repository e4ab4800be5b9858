"""Reports and models built on the warehouse."""
