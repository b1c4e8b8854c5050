"""Named jobs over the basketball, film and web-activity tables."""
