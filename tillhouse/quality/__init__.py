"""Data quality checks on delivered files and the raw layer: find data that would fail to load or miss the marts."""
