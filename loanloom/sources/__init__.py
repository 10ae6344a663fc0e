"""Read tables, streams and raw input files, and publish results."""
