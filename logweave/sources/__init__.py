"""Sources: the store tables, raw log text, listings, syslog and captures."""
