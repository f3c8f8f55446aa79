"""End-to-end products assembled from the operators, and the job entry points."""
