"""Batch jobs that read input, quarantine invalid records and write results to the given directories."""
