"""DataFrame-to-DataFrame operators of the analytics and quality checks."""
