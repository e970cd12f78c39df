"""Whole runs composed from operators: layers, the medallion run, document tables."""
