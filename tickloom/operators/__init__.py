"""DataFrame-to-DataFrame transformations, independent of where their tables are stored."""
