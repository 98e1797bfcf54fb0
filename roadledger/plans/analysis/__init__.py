"""Reports on when, where and why crashes happen, and to whom."""
