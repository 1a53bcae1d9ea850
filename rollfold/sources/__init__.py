"""Sources: reading tables and turning each raw feed into the shared daily spend shape."""
