"""Where jobs keep their tables: the warehouse, stores for incremental state, and shared scratch space."""
