"""Where data comes from and goes to: typed tables, CSV feeds, delivered lines and run storage."""
