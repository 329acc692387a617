"""Reading and writing: the landing zone and the layer tables."""
