"""DataFrame -> DataFrame building blocks of the linkage and scoring jobs."""
