"""Route, revenue and cab movement analytics for fleet planning."""
