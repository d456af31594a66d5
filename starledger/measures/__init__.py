"""Named measures that can be evaluated at any grain and with any filters."""
