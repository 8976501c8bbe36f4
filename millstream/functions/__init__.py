"""Column expressions: time, numeric, wire codec and text splitting."""
