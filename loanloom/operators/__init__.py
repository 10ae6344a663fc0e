"""DataFrame-to-DataFrame operators that are independent of storage paths and scale to tables of any size."""
