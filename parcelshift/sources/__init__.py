"""Read source tables from files and databases, and write results."""
