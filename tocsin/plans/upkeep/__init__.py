"""Jobs that load, audit and repair the post store and the vector collection."""
