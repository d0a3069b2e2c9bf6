"""DataFrame-to-DataFrame transformations and reports."""
