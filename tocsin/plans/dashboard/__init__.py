"""Jobs that build the dashboard's charts and feeds from the post store."""
