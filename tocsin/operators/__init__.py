"""General-purpose DataFrame operators, designed so that a hot key cannot overload a task."""
