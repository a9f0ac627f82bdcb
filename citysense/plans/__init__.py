"""Jobs: each takes a session and a data set folder and returns its result."""
