"""DataFrame -> DataFrame building blocks for the trip reports."""
