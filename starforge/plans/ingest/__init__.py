"""Jobs that read, repair and inspect incoming text files."""
