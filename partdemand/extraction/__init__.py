"""Extract rows from captured pages, with one module per page kind."""
