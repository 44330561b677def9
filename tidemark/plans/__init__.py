"""Jobs taking a session and the folder holding the tables, returning a DataFrame."""
