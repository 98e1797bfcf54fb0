"""Jobs that archive, audit and clean the raw crash data."""
