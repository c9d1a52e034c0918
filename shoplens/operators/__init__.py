"""DataFrame operators over the shop's records; each returns a lazy DataFrame."""
