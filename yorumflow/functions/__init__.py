"""Column-level building blocks: markup, JSON feeds, dates and record fields."""
