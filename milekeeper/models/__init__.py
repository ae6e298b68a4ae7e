"""Member and flight activity models, trained with MLlib and evaluated on held-out data."""
