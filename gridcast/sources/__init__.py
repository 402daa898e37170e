"""Reading landed tables and raw payloads, and the numbered source registry."""
