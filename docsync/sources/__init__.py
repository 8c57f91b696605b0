"""Reading the company tables with declared schemas, and staged, atomic writes."""
