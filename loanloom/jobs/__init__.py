"""Batch jobs that combine operators and models, publish the results and log their activity."""
