"""Sales movement and zero-mover analysis by store, department and family line."""
