"""Model graph, publishing and run reports."""
