"""Jobs that clean, validate and profile the incoming feed before it is loaded."""
