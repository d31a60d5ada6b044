"""Column-level helpers: scopes, times, regexes, masks and text rendering."""
