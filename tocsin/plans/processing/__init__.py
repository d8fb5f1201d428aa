"""Jobs that process topic messages into labelled posts, vector points and counts."""
