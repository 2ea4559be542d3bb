"""DataFrame operators of the listings warehouse."""
