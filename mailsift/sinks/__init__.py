"""Writers for the mail table and the roles table."""
