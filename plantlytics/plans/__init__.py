"""Reports and analyses, organized by business domain."""
