"""Jobs that load deliveries into the flat table and the star schema."""
