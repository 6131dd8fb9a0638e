"""Models trained on the catalogue to predict sub-department, tax, price and zero-mover risk."""
