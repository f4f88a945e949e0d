"""Jobs that validate the stored star schema and fix data quality issues from repeated loads."""
