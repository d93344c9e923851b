"""Jobs that train models on the archive and apply them."""
