"""Change data capture (CDC): apply order line changes and product updates to the typed tables."""
