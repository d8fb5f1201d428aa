"""Title embedding and vector search jobs."""
