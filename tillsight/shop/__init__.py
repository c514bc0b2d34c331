"""Sales analyses of a shop's monthly order files."""
