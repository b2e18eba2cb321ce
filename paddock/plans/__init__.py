"""Named jobs that read the tables and compose the operators."""
