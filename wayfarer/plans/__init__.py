"""The pipeline's datasets, composed from sources and operators, and its jobs."""
