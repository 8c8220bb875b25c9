"""Jobs that publish tables, maintain them and run timed experiments."""
